-- One row per (rule_id, seq) of the rule log.
SELECT DISTINCT ON (rule_id, seq) rule_id, seq, effective_ts, op, kind, streams, params, output FROM rule_log
