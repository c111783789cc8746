-- p4 left-joined to p5 on the stored key, report date as DATE.
SELECT b.user_id, b.object_id, b.calendar_overlaps, b.mentions, b.reactions, b.response_rate, c.reports_to, c.same_unit, c.skip_level, c.org_distance, c.affinity_score, CAST(b.report_dt AS DATE) AS report_dt
FROM pair_features_p4 b LEFT JOIN pair_features_p5 c ON b.user_id = c.user_id AND b.object_id = c.object_id AND b.report_dt = c.report_dt
