-- Landed lines classified and parsed: one JSON object per loaded line, declared
-- fields by exact key, wrong JSON types null, both time texts converted.
lines AS (
  SELECT *, regexp_full_match(line, '\s*') AS blank,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS loaded
  FROM trip_lines),
parsed AS (
  SELECT file_name, file_modified, line_number, line, blank, loaded,
    CASE WHEN loaded THEN line END::JSON AS obj FROM lines),
trips AS (
  SELECT file_name, line_number,
    CASE WHEN json_type(obj, '$."trip_id"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."trip_id"')::VARCHAR AS BIGINT) END AS trip_id,
    CASE WHEN json_type(obj, '$."VendorID"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."VendorID"')::VARCHAR AS BIGINT) END AS VendorID,
    CASE WHEN json_type(obj, '$."tpep_pickup_datetime"') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."tpep_pickup_datetime"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN try_cast(replace(json_extract_string(obj, '$."tpep_pickup_datetime"'), 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
    CASE WHEN json_type(obj, '$."tpep_dropoff_datetime"') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$."tpep_dropoff_datetime"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') THEN try_cast(replace(json_extract_string(obj, '$."tpep_dropoff_datetime"'), 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime,
    CASE WHEN json_type(obj, '$."passenger_count"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."passenger_count"')::VARCHAR AS BIGINT) END AS passenger_count,
    CASE WHEN json_type(obj, '$."trip_distance"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."trip_distance"')::VARCHAR AS DOUBLE) END AS trip_distance,
    CASE WHEN json_type(obj, '$."RatecodeID"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."RatecodeID"')::VARCHAR AS BIGINT) END AS RatecodeID,
    CASE WHEN json_type(obj, '$."store_and_fwd_flag"') = 'VARCHAR' THEN json_extract_string(obj, '$."store_and_fwd_flag"') END AS store_and_fwd_flag,
    CASE WHEN json_type(obj, '$."PULocationID"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."PULocationID"')::VARCHAR AS BIGINT) END AS PULocationID,
    CASE WHEN json_type(obj, '$."DOLocationID"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."DOLocationID"')::VARCHAR AS BIGINT) END AS DOLocationID,
    CASE WHEN json_type(obj, '$."payment_type"') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(obj, '$."payment_type"')::VARCHAR AS BIGINT) END AS payment_type,
    CASE WHEN json_type(obj, '$."fare_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."fare_amount"')::VARCHAR AS DOUBLE) END AS fare_amount,
    CASE WHEN json_type(obj, '$."tip_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."tip_amount"')::VARCHAR AS DOUBLE) END AS tip_amount,
    CASE WHEN json_type(obj, '$."tolls_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."tolls_amount"')::VARCHAR AS DOUBLE) END AS tolls_amount,
    CASE WHEN json_type(obj, '$."total_amount"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."total_amount"')::VARCHAR AS DOUBLE) END AS total_amount,
    CASE WHEN json_type(obj, '$."congestion_surcharge"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."congestion_surcharge"')::VARCHAR AS DOUBLE) END AS congestion_surcharge,
    CASE WHEN json_type(obj, '$."airport_fee"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(json_extract(obj, '$."airport_fee"')::VARCHAR AS DOUBLE) END AS airport_fee,
    CASE WHEN json_type(obj, '$."device"') = 'OBJECT' THEN struct_pack(meter_id := CASE WHEN json_type(obj, '$.device.meter_id') = 'VARCHAR' THEN json_extract_string(obj, '$.device.meter_id') END, firmware := CASE WHEN json_type(obj, '$.device.firmware') = 'VARCHAR' THEN json_extract_string(obj, '$.device.firmware') END) END AS device,
    file_modified, blank, loaded, line
  FROM parsed)
