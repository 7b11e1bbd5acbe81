SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM model_replies
