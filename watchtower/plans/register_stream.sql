-- Every stored row with the five declared fields of awsStream.
SELECT ingest_offset, event_id, event_time, data_source, dst_ip4, access_check_results FROM security_events
