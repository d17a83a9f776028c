from stationlake.cli import main
from stationlake.llm import queries

if __name__ == "__main__":
    main(catalogue=queries)
