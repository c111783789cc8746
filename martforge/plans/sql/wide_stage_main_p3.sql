-- Main left-joined to p3 on the stored key, report date as DATE.
SELECT m.user_id, m.object_id, m.week_num, m.meet_cnt, m.call_cnt, m.chat_cnt, m.email_cnt, m.meet_minutes, m.call_minutes, m.avg_reply_hours, a.shared_projects, a.shared_chats, a.joint_tasks, a.doc_edits, a.tie_strength, CAST(m.report_dt AS DATE) AS report_dt
FROM pair_features_main m LEFT JOIN pair_features_p3 a ON m.user_id = a.user_id AND m.object_id = a.object_id AND m.report_dt = a.report_dt
