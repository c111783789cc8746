-- Main left-joined to p3, p4 and p5 on the stored key; stamped; report date as DATE.
SELECT m.user_id, m.object_id, m.week_num, m.meet_cnt, m.call_cnt, m.chat_cnt, m.email_cnt, m.meet_minutes, m.call_minutes, m.avg_reply_hours,
       a.shared_projects, a.shared_chats, a.joint_tasks, a.doc_edits, a.tie_strength,
       b.calendar_overlaps, b.mentions, b.reactions, b.response_rate,
       c.reports_to, c.same_unit, c.skip_level, c.org_distance, c.affinity_score,
       TIMESTAMP '2026-12-01 06:00:00' AS t_changed_dttm, CAST(m.report_dt AS DATE) AS report_dt
FROM pair_features_main m
LEFT JOIN pair_features_p3 a ON m.user_id = a.user_id AND m.object_id = a.object_id AND m.report_dt = a.report_dt
LEFT JOIN pair_features_p4 b ON m.user_id = b.user_id AND m.object_id = b.object_id AND m.report_dt = b.report_dt
LEFT JOIN pair_features_p5 c ON m.user_id = c.user_id AND m.object_id = c.object_id AND m.report_dt = c.report_dt
