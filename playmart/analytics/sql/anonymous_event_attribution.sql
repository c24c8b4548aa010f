SELECT own.session_id, own.item_in_session, own.ts, own.page, own.auth,
    other.user_id AS attributed_user_id, other.ts - own.moment AS offset_ms
FROM (
    SELECT *, row_number() OVER () AS event_no,
        CASE WHEN ts >= -62135596800000 AND ts < 253402300800000 THEN ts END AS moment
    FROM staging_events WHERE user_id IS NULL
) own
LEFT JOIN ${timed_events} other
    ON other.user_id IS NOT NULL AND other.session_id = own.session_id AND abs(other.ts - own.moment) <= 1800000
QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY abs(offset_ms), other.ts DESC, other.user_id) = 1
