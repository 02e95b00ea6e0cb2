SELECT input_file, count(*) AS requests_estimate, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM (SELECT unnest(input_files) AS input_file FROM mon_jdls_parsed)
WHERE input_file IS NOT NULL
GROUP BY input_file
QUALIFY requests_estimate > total_requests * 0.001::DOUBLE
