-- The staged join restricted to the years 2021 to 2026.
WITH s1 AS (
  SELECT m.user_id, m.object_id, m.week_num, m.meet_cnt, m.call_cnt, m.chat_cnt, m.email_cnt, m.meet_minutes, m.call_minutes, m.avg_reply_hours, a.shared_projects, a.shared_chats, a.joint_tasks, a.doc_edits, a.tie_strength, CAST(m.report_dt AS DATE) AS report_dt
  FROM pair_features_main m LEFT JOIN pair_features_p3 a ON m.user_id = a.user_id AND m.object_id = a.object_id AND m.report_dt = a.report_dt
),
s2 AS (
  SELECT b.user_id, b.object_id, b.calendar_overlaps, b.mentions, b.reactions, b.response_rate, c.reports_to, c.same_unit, c.skip_level, c.org_distance, c.affinity_score, CAST(b.report_dt AS DATE) AS report_dt
  FROM pair_features_p4 b LEFT JOIN pair_features_p5 c ON b.user_id = c.user_id AND b.object_id = c.object_id AND b.report_dt = c.report_dt
)
SELECT s1.user_id, s1.object_id, s1.week_num, s1.meet_cnt, s1.call_cnt, s1.chat_cnt, s1.email_cnt, s1.meet_minutes, s1.call_minutes, s1.avg_reply_hours, s1.shared_projects, s1.shared_chats, s1.joint_tasks, s1.doc_edits, s1.tie_strength, s2.calendar_overlaps, s2.mentions, s2.reactions, s2.response_rate, s2.reports_to, s2.same_unit, s2.skip_level, s2.org_distance, s2.affinity_score,
       TIMESTAMP '2026-12-01 06:00:00' AS t_changed_dttm, s1.report_dt
FROM s1 LEFT JOIN s2 ON s1.user_id = s2.user_id AND s1.object_id = s2.object_id AND s1.report_dt = s2.report_dt
WHERE year(s1.report_dt) BETWEEN 2021 AND 2026
