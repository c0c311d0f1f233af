-- Text location key of each Silver row.
SELECT id, concat_ws(',', CAST(start_lat AS VARCHAR), CAST(start_lng AS VARCHAR)) AS lat_lng FROM silver
