-- Replays each rule's changes in seq order through absent, enabled and paused states.
WITH RECURSIVE d AS (
    SELECT DISTINCT ON (rule_id, seq) * FROM rule_log
), c AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY seq) AS rn,
           coalesce(op IN ('add', 'update', 'delete', 'disable', 'enable'), false) AS op_ok,
           coalesce(kind IN ('filter', 'followed_by', 'sequence', 'threshold', 'distinct_threshold', 'absent',
                             'deduplicate', 'window_join')
                    AND len(streams) > 0 AND json_valid(params) AND try(json_type(params)) = 'OBJECT', false) AS def_ok
    FROM d
), step AS (
    SELECT c.*, 'absent' AS prior FROM c WHERE rn = 1
), replay AS (
    SELECT rule_id, rn, seq, op, effective_ts, kind, streams, params, output, op_ok, def_ok, prior,
           CASE WHEN NOT op_ok THEN 'unsupported op'
                WHEN op IN ('add', 'update') AND NOT def_ok THEN 'bad definition'
                WHEN op = 'add' AND prior <> 'absent' THEN 'duplicate add'
                WHEN op <> 'add' AND prior = 'absent' THEN 'unknown rule' END AS reason
    FROM step
    UNION ALL
    SELECT c.rule_id, c.rn, c.seq, c.op, c.effective_ts, c.kind, c.streams, c.params, c.output, c.op_ok, c.def_ok, s.after,
           CASE WHEN NOT c.op_ok THEN 'unsupported op'
                WHEN c.op IN ('add', 'update') AND NOT c.def_ok THEN 'bad definition'
                WHEN c.op = 'add' AND s.after <> 'absent' THEN 'duplicate add'
                WHEN c.op <> 'add' AND s.after = 'absent' THEN 'unknown rule' END
    FROM (SELECT *, CASE WHEN reason IS NOT NULL THEN prior
                         WHEN op IN ('add', 'enable') THEN 'enabled' WHEN op = 'disable' THEN 'paused'
                         WHEN op = 'delete' THEN 'absent' ELSE prior END AS after FROM replay) s
    JOIN c ON c.rule_id = s.rule_id AND c.rn = s.rn + 1
), states AS (
    SELECT *, reason IS NULL AS valid,
           CASE WHEN reason IS NOT NULL THEN prior
                WHEN op IN ('add', 'enable') THEN 'enabled' WHEN op = 'disable' THEN 'paused'
                WHEN op = 'delete' THEN 'absent' ELSE prior END AS after
    FROM replay
)
SELECT rule_id, seq, op, valid, reason FROM states
