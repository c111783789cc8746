-- Per feature table and numeric column: rows, NULLs, distinct values, min and max.
SELECT 'pair_features_main' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls, count(DISTINCT user_id) AS distinct_values, CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'object_id' AS column_name, count(*) AS rows, count(*) - count(object_id) AS nulls, count(DISTINCT object_id) AS distinct_values, CAST(min(object_id) AS DOUBLE) AS min_value, CAST(max(object_id) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'week_num' AS column_name, count(*) AS rows, count(*) - count(week_num) AS nulls, count(DISTINCT week_num) AS distinct_values, CAST(min(week_num) AS DOUBLE) AS min_value, CAST(max(week_num) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'meet_cnt' AS column_name, count(*) AS rows, count(*) - count(meet_cnt) AS nulls, count(DISTINCT meet_cnt) AS distinct_values, CAST(min(meet_cnt) AS DOUBLE) AS min_value, CAST(max(meet_cnt) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'call_cnt' AS column_name, count(*) AS rows, count(*) - count(call_cnt) AS nulls, count(DISTINCT call_cnt) AS distinct_values, CAST(min(call_cnt) AS DOUBLE) AS min_value, CAST(max(call_cnt) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'chat_cnt' AS column_name, count(*) AS rows, count(*) - count(chat_cnt) AS nulls, count(DISTINCT chat_cnt) AS distinct_values, CAST(min(chat_cnt) AS DOUBLE) AS min_value, CAST(max(chat_cnt) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'email_cnt' AS column_name, count(*) AS rows, count(*) - count(email_cnt) AS nulls, count(DISTINCT email_cnt) AS distinct_values, CAST(min(email_cnt) AS DOUBLE) AS min_value, CAST(max(email_cnt) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'meet_minutes' AS column_name, count(*) AS rows, count(*) - count(meet_minutes) AS nulls, count(DISTINCT meet_minutes) AS distinct_values, CAST(min(meet_minutes) AS DOUBLE) AS min_value, CAST(max(meet_minutes) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'call_minutes' AS column_name, count(*) AS rows, count(*) - count(call_minutes) AS nulls, count(DISTINCT call_minutes) AS distinct_values, CAST(min(call_minutes) AS DOUBLE) AS min_value, CAST(max(call_minutes) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_main' AS table_name, 'avg_reply_hours' AS column_name, count(*) AS rows, count(*) - count(avg_reply_hours) AS nulls, count(DISTINCT avg_reply_hours) AS distinct_values, CAST(min(avg_reply_hours) AS DOUBLE) AS min_value, CAST(max(avg_reply_hours) AS DOUBLE) AS max_value FROM pair_features_main
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls, count(DISTINCT user_id) AS distinct_values, CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'object_id' AS column_name, count(*) AS rows, count(*) - count(object_id) AS nulls, count(DISTINCT object_id) AS distinct_values, CAST(min(object_id) AS DOUBLE) AS min_value, CAST(max(object_id) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'shared_projects' AS column_name, count(*) AS rows, count(*) - count(shared_projects) AS nulls, count(DISTINCT shared_projects) AS distinct_values, CAST(min(shared_projects) AS DOUBLE) AS min_value, CAST(max(shared_projects) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'shared_chats' AS column_name, count(*) AS rows, count(*) - count(shared_chats) AS nulls, count(DISTINCT shared_chats) AS distinct_values, CAST(min(shared_chats) AS DOUBLE) AS min_value, CAST(max(shared_chats) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'joint_tasks' AS column_name, count(*) AS rows, count(*) - count(joint_tasks) AS nulls, count(DISTINCT joint_tasks) AS distinct_values, CAST(min(joint_tasks) AS DOUBLE) AS min_value, CAST(max(joint_tasks) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'doc_edits' AS column_name, count(*) AS rows, count(*) - count(doc_edits) AS nulls, count(DISTINCT doc_edits) AS distinct_values, CAST(min(doc_edits) AS DOUBLE) AS min_value, CAST(max(doc_edits) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p3' AS table_name, 'tie_strength' AS column_name, count(*) AS rows, count(*) - count(tie_strength) AS nulls, count(DISTINCT tie_strength) AS distinct_values, CAST(min(tie_strength) AS DOUBLE) AS min_value, CAST(max(tie_strength) AS DOUBLE) AS max_value FROM pair_features_p3
UNION ALL
SELECT 'pair_features_p4' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls, count(DISTINCT user_id) AS distinct_values, CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value FROM pair_features_p4
UNION ALL
SELECT 'pair_features_p4' AS table_name, 'object_id' AS column_name, count(*) AS rows, count(*) - count(object_id) AS nulls, count(DISTINCT object_id) AS distinct_values, CAST(min(object_id) AS DOUBLE) AS min_value, CAST(max(object_id) AS DOUBLE) AS max_value FROM pair_features_p4
UNION ALL
SELECT 'pair_features_p4' AS table_name, 'calendar_overlaps' AS column_name, count(*) AS rows, count(*) - count(calendar_overlaps) AS nulls, count(DISTINCT calendar_overlaps) AS distinct_values, CAST(min(calendar_overlaps) AS DOUBLE) AS min_value, CAST(max(calendar_overlaps) AS DOUBLE) AS max_value FROM pair_features_p4
UNION ALL
SELECT 'pair_features_p4' AS table_name, 'mentions' AS column_name, count(*) AS rows, count(*) - count(mentions) AS nulls, count(DISTINCT mentions) AS distinct_values, CAST(min(mentions) AS DOUBLE) AS min_value, CAST(max(mentions) AS DOUBLE) AS max_value FROM pair_features_p4
UNION ALL
SELECT 'pair_features_p4' AS table_name, 'reactions' AS column_name, count(*) AS rows, count(*) - count(reactions) AS nulls, count(DISTINCT reactions) AS distinct_values, CAST(min(reactions) AS DOUBLE) AS min_value, CAST(max(reactions) AS DOUBLE) AS max_value FROM pair_features_p4
UNION ALL
SELECT 'pair_features_p4' AS table_name, 'response_rate' AS column_name, count(*) AS rows, count(*) - count(response_rate) AS nulls, count(DISTINCT response_rate) AS distinct_values, CAST(min(response_rate) AS DOUBLE) AS min_value, CAST(max(response_rate) AS DOUBLE) AS max_value FROM pair_features_p4
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'user_id' AS column_name, count(*) AS rows, count(*) - count(user_id) AS nulls, count(DISTINCT user_id) AS distinct_values, CAST(min(user_id) AS DOUBLE) AS min_value, CAST(max(user_id) AS DOUBLE) AS max_value FROM pair_features_p5
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'object_id' AS column_name, count(*) AS rows, count(*) - count(object_id) AS nulls, count(DISTINCT object_id) AS distinct_values, CAST(min(object_id) AS DOUBLE) AS min_value, CAST(max(object_id) AS DOUBLE) AS max_value FROM pair_features_p5
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'reports_to' AS column_name, count(*) AS rows, count(*) - count(reports_to) AS nulls, count(DISTINCT reports_to) AS distinct_values, CAST(min(reports_to) AS DOUBLE) AS min_value, CAST(max(reports_to) AS DOUBLE) AS max_value FROM pair_features_p5
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'same_unit' AS column_name, count(*) AS rows, count(*) - count(same_unit) AS nulls, count(DISTINCT same_unit) AS distinct_values, CAST(min(same_unit) AS DOUBLE) AS min_value, CAST(max(same_unit) AS DOUBLE) AS max_value FROM pair_features_p5
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'skip_level' AS column_name, count(*) AS rows, count(*) - count(skip_level) AS nulls, count(DISTINCT skip_level) AS distinct_values, CAST(min(skip_level) AS DOUBLE) AS min_value, CAST(max(skip_level) AS DOUBLE) AS max_value FROM pair_features_p5
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'org_distance' AS column_name, count(*) AS rows, count(*) - count(org_distance) AS nulls, count(DISTINCT org_distance) AS distinct_values, CAST(min(org_distance) AS DOUBLE) AS min_value, CAST(max(org_distance) AS DOUBLE) AS max_value FROM pair_features_p5
UNION ALL
SELECT 'pair_features_p5' AS table_name, 'affinity_score' AS column_name, count(*) AS rows, count(*) - count(affinity_score) AS nulls, count(DISTINCT affinity_score) AS distinct_values, CAST(min(affinity_score) AS DOUBLE) AS min_value, CAST(max(affinity_score) AS DOUBLE) AS max_value FROM pair_features_p5
