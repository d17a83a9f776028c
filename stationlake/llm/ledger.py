"""An append-only, content-addressed cache of computed results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.joins import Lookup
from stationlake.storage.folders import ScratchFolder, glob_exists


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ResultCache:
    """A Parquet table of results, keyed by the ``digest`` of the input text.

    The table is append-only. Concurrent runs may write the same result, so readers must tolerate
    duplicates. Without a path, the cache starts empty in a new directory on shared cluster storage.
    """

    def __init__(self, spark: SparkSession, path: str | None, ddl: str) -> None:
        self._spark = spark
        self._path = path or ScratchFolder(spark).path
        self._ddl = ddl

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._ddl).parquet(self._path)

    def append(self, df: DataFrame) -> None:
        df.hint("rebalance").write.mode("append").parquet(self._path)

    def pending(
        self,
        texts_df: DataFrame,
        digests_df: DataFrame,
        versions: list[str],
        cached_versions: Column,
    ) -> DataFrame:
        """Return ``digest``, ``text`` and the missing ``versions`` of each text not fully cached.

        The result has one row per distinct text. ``texts_df`` has ``digest`` and ``text``;
        ``digests_df`` has the same digests and is cheap to read. ``versions`` lists the versions
        required for every text, and ``cached_versions`` gives those covered by a cache row. If few
        texts are pending, only those are shuffled.
        """
        required_versions = F.lit(versions).cast("array<string>")
        texts_df = texts_df.select("digest", "text")
        if not glob_exists(self._spark, self._path):
            return texts_df.dropDuplicates(["digest"]).withColumn(
                "versions", required_versions
            )
        completed_versions = F.flatten(F.collect_set(cached_versions)).alias("done")
        missing_versions = F.coalesce(
            F.array_except(required_versions, "done"), required_versions
        ).alias("versions")
        pending_lookup = Lookup(
            digests_df.select("digest")
            .distinct()
            .join(
                self.read().groupBy("digest").agg(completed_versions), "digest", "left"
            )
            .select("digest", missing_versions)
            .filter(F.size("versions") > 0)
        )
        if pending_lookup.fits_in_memory:
            return pending_lookup.join(texts_df, ["digest"]).dropDuplicates(["digest"])
        return texts_df.dropDuplicates(["digest"]).join(pending_lookup.rows, "digest")
