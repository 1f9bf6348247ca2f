-- Bodies that are one JSON object with all fourteen event fields, non-null and correctly typed.
WITH m AS (
    SELECT msg_offset, trim(body) AS b FROM event_messages
), o AS (
    SELECT * FROM m WHERE json_valid(b) AND try(json_type(b)) = 'OBJECT'
)
SELECT msg_offset,
       CAST(json_extract(b, '$.event_id') AS INTEGER) AS event_id,
       json_extract_string(b, '$.event_time') AS event_time,
       json_extract_string(b, '$.data_source') AS data_source,
       json_extract_string(b, '$.dst_ip4') AS dst_ip4,
       json_extract_string(b, '$.access_check_results') AS access_check_results,
       json_extract_string(b, '$.src_ip4') AS src_ip4,
       json_extract_string(b, '$.user_name') AS user_name,
       json_extract_string(b, '$.event_type') AS event_type,
       CAST(json_extract(b, '$.dst_port') AS INTEGER) AS dst_port,
       CAST(json_extract(b, '$.bytes_in') AS INTEGER) AS bytes_in,
       CAST(json_extract(b, '$.bytes_out') AS INTEGER) AS bytes_out,
       CAST(json_extract(b, '$.vuln_cvss') AS INTEGER) AS vuln_cvss,
       CAST(json_extract(b, '$.cpu_pct') AS FLOAT) AS cpu_pct,
       CAST(json_extract(b, '$.is_suspicious') AS BOOLEAN) AS is_suspicious
FROM o
WHERE json_type(b, '$."event_id"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(b, '$."event_id"') AS BIGINT) BETWEEN -2147483648 AND 2147483647
  AND json_type(b, '$."dst_port"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(b, '$."dst_port"') AS BIGINT) BETWEEN -2147483648 AND 2147483647
  AND json_type(b, '$."bytes_in"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(b, '$."bytes_in"') AS BIGINT) BETWEEN -2147483648 AND 2147483647
  AND json_type(b, '$."bytes_out"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(b, '$."bytes_out"') AS BIGINT) BETWEEN -2147483648 AND 2147483647
  AND json_type(b, '$."vuln_cvss"') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(b, '$."vuln_cvss"') AS BIGINT) BETWEEN -2147483648 AND 2147483647
  AND json_type(b, '$."event_time"') = 'VARCHAR'
  AND json_type(b, '$."data_source"') = 'VARCHAR'
  AND json_type(b, '$."dst_ip4"') = 'VARCHAR'
  AND json_type(b, '$."access_check_results"') = 'VARCHAR'
  AND json_type(b, '$."src_ip4"') = 'VARCHAR'
  AND json_type(b, '$."user_name"') = 'VARCHAR'
  AND json_type(b, '$."event_type"') = 'VARCHAR'
  AND json_type(b, '$."cpu_pct"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(b, '$."is_suspicious"') = 'BOOLEAN'
