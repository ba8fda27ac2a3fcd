SELECT v.reply_id, v.verdict, p.* EXCLUDE (reply_id)
FROM reply_verdicts v
LEFT JOIN candidate_pool p ON p.reply_id = v.reply_id
