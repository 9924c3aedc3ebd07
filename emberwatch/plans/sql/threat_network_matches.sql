WITH spellings AS (
    SELECT source_ip AS spelling FROM security_events UNION SELECT split_part(indicator, '/', 1) FROM ip_reputation
), numbers AS (
    SELECT spelling, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS number
    FROM (SELECT spelling,
                 list_transform(string_split(spelling, '.'), lambda part: try_cast(part AS UTINYINT)::BIGINT) AS octets
          FROM spellings)
    WHERE len(octets) = 4 AND list_count(octets) = 4 AND array_to_string(octets, '.') = spelling
), networks AS (
    SELECT DISTINCT indicator, number, coalesce(try_cast(split_part(indicator, '/', 2) AS INTEGER), 32) AS prefix_length
    FROM {{reputation_feed_upsert}} JOIN numbers ON spelling = split_part(indicator, '/', 1)
    WHERE prefix_length BETWEEN 0 AND 32 AND indicator IN (spelling, spelling || '/' || prefix_length)
), seen AS (
    SELECT source_ip, number, count(*) AS event_count
    FROM security_events JOIN numbers ON spelling = source_ip
    GROUP BY 1, 2
)
SELECT source_ip, indicator, prefix_length, count(*) OVER (PARTITION BY source_ip) AS matching_indicators, event_count
FROM seen s JOIN networks n ON s.number >> (32 - prefix_length) = n.number >> (32 - prefix_length)
QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY prefix_length DESC, indicator) = 1
