SELECT unnest(regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\pZ]+')) AS word
FROM tweets
WHERE user_name = 'plovarn_job_wire'
