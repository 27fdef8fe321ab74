-- Chart responses; chart is null for an unusable one.
SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) AND ltrim(payload) LIKE '{%'
               THEN from_json(payload, '{"prices": [["DOUBLE"]], "market_caps": [["DOUBLE"]],
                                         "total_volumes": [["DOUBLE"]]}') END AS chart
FROM chart_responses
