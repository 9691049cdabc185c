-- Requests per URL by status class over the whole log.
SELECT url, COUNT(*) AS req_cnt,
    COUNT(*) FILTER (WHERE status BETWEEN 200 AND 299) AS cnt_2xx,
    COUNT(*) FILTER (WHERE status BETWEEN 300 AND 399) AS cnt_3xx,
    COUNT(*) FILTER (WHERE status BETWEEN 400 AND 499) AS cnt_4xx,
    COUNT(*) FILTER (WHERE status BETWEEN 500 AND 599) AS cnt_5xx,
    COUNT(*) FILTER (WHERE status IS NULL OR status < 200 OR status > 599) AS cnt_other
FROM access_log GROUP BY url
