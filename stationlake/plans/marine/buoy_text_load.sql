WITH lines AS (
    SELECT file_id, station_id, feed,
           regexp_extract_all(ltrim(texts[1], '#'), '\S+') AS header,
           generate_subscripts(texts, 1)::INTEGER AS line_no, unnest(texts) AS line
    FROM (SELECT *, string_split(content, chr(10)) AS texts FROM buoy_files)
), cells AS (
    SELECT file_id, line_no, station_id, feed, unnest(header) AS name,
           nullif(TRY_CAST(unnest(regexp_extract_all(line, '\S+')) AS DOUBLE), 'NaN'::DOUBLE) AS v
    FROM lines
    WHERE line_no > 1 AND line NOT LIKE '#%' AND len(regexp_extract_all(line, '\S+')) = len(header)
), records AS (
    SELECT file_id, line_no, station_id, feed, map(list(name), list(v)) AS f FROM cells GROUP BY ALL
), dated AS (
    SELECT *, coalesce(f['YYYY'], f['YY'])::INTEGER AS y,
           CASE WHEN map_contains(f, 'mm') THEN f['mm'] ELSE 0 END::INTEGER AS minutes
    FROM records
)
SELECT file_id, line_no, station_id, feed,
       try(make_timestamp(
           y + CASE WHEN y < 70 THEN 2000 WHEN y < 100 THEN 1900 ELSE 0 END,
           f['MM']::INTEGER, f['DD']::INTEGER, nullif(f['hh']::INTEGER, 24), minutes, 0
       )) AT TIME ZONE 'UTC' AS time_utc,
       nullif(coalesce(f['WDIR'], f['WD'], f['DIR']), 999) AS wdir,
       nullif(coalesce(f['WSPD'], f['SPD']), 99) AS wspd,
       nullif(coalesce(f['GST'], f['GSP']), 99) AS gst,
       nullif(coalesce(f['WVHT'], f['H0']), 99) AS wvht,
       nullif(coalesce(f['DPD'], f['DOMPD']), 99) AS dpd,
       nullif(coalesce(f['APD'], f['AVP']), 99) AS apd,
       nullif(f['MWD'], 999) AS mwd,
       nullif(coalesce(f['PRES'], f['BAR'], f['BARO']), 9999) AS pres,
       nullif(f['ATMP'], 999) AS atmp,
       nullif(f['WTMP'], 999) AS wtmp,
       nullif(f['DEWP'], 999) AS dewp,
       nullif(f['VIS'], 99) AS vis,
       nullif(f['PTDY'], 99) AS ptdy,
       nullif(f['TIDE'], 99) AS tide,
       nullif(f['GDR'], 999) AS gdr,
       nullif(coalesce(f['GTIME'], f['GMN']), 9999) AS gtime
FROM dated
WHERE time_utc IS NOT NULL
