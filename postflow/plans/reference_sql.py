"""Reference SQL (DuckDB dialect) stating what many jobs return, used to test them.

Each constant is one query over the raw tables registered as views under
their own names (pin_source, pin_messages, lake_objects, api_requests,
serving_posts, offset_commits). Shared pieces are written once as fragments
and composed into the queries. Names that are SQL keywords are quoted.
"""

from __future__ import annotations

from postflow.schema import INT_FIELDS, PLACEHOLDERS, POST_FIELDS

_STRING_FIELDS = [f for f in POST_FIELDS if f not in INT_FIELDS]


def _q(name: str) -> str:
    return f'"{name}"'


def _decoded(field: str, obj: str = "o") -> str:
    """Post decoding of one field from a JSON object column (NULL when not an object)."""
    path = f"'$.\"{field}\"'"
    if field in INT_FIELDS:
        return (
            f"CASE WHEN json_type({obj}, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string({obj}, {path}) AS INTEGER) END"
        )
    return (
        f"CASE WHEN json_type({obj}, {path}) = 'VARCHAR' THEN json_extract_string({obj}, {path}) "
        f"WHEN json_type({obj}, {path}) = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract({obj}, {path}) AS VARCHAR) END"
    )


def _lenient_int(field: str, obj: str = "o") -> str:
    """A JSON integer or a digit string that fits INT."""
    path = f"'$.\"{field}\"'"
    return (
        f"CASE WHEN json_type({obj}, {path}) IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string({obj}, {path}) AS INTEGER) "
        f"WHEN json_type({obj}, {path}) = 'VARCHAR' AND regexp_matches(json_extract_string({obj}, {path}), '^-?[0-9]+$') "
        f"THEN TRY_CAST(json_extract_string({obj}, {path}) AS INTEGER) END"
    )


def _objects(relation: str, text: str) -> str:
    """``relation`` with ``o``: the text parsed as JSON when it is an object, else NULL."""
    return (
        f"(SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM "
        f"(SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS j FROM {relation}))"
    )


def _decoded_fields(obj: str = "o") -> str:
    return ", ".join(f"{_decoded(f, obj)} AS {_q(f)}" for f in POST_FIELDS)


def _nullified(col: str) -> str:
    values = PLACEHOLDERS.get(col)
    if not values:
        return _q(col)
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"CASE WHEN {_q(col)} IN ({listed}) THEN NULL ELSE {_q(col)} END"


_EXACT = r"'^\s*([0-9]+)(?:\.([0-9]+))?([kM]?)\s*$'"
_COMPAT = r"'^\s*([+-]?)([0-9]+)(?:\.[0-9]+)?\s*$'"


def _count_exact(col: str) -> str:
    whole = f"TRY_CAST(regexp_extract({col}, {_EXACT}, 1) AS HUGEINT)"
    frac = f"CAST(rpad(substr(regexp_extract({col}, {_EXACT}, 2), 1, 6), 6, '0') AS BIGINT)"
    mult = f"(CASE regexp_extract({col}, {_EXACT}, 3) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)"
    return f"CASE WHEN regexp_matches({col}, {_EXACT}) THEN TRY_CAST({whole} * {mult} + ({frac} * {mult}) // 1000000 AS BIGINT) END"


def _count_compat(col: str) -> str:
    e = f"(CASE WHEN ends_with({col}, 'k') THEN replace({col}, 'k', '000') WHEN ends_with({col}, 'M') THEN replace({col}, 'M', '000000') END)"
    sign = f"(CASE WHEN regexp_extract({e}, {_COMPAT}, 1) = '-' THEN '-' ELSE '' END)"
    return f"CASE WHEN regexp_matches({e}, {_COMPAT}) THEN TRY_CAST({sign} || regexp_extract({e}, {_COMPAT}, 2) AS INTEGER) END"


_DISTINCT_MESSAGES = (
    '(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS _copy '
    "FROM pin_messages) WHERE _copy = 1)"
)
_DECODED_MESSAGES = (
    f'(SELECT "partition", "offset", "timestamp", {_decoded_fields()} '
    f"FROM {_objects(_DISTINCT_MESSAGES, 'decode(value)')})"
)
_CURRENT_LAKE = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) AS _rn "
    "FROM lake_objects) WHERE _rn = 1)"
)
_IS_POST_KEY = "starts_with(object_key, 'events/event-') AND ends_with(object_key, '.json')"


def _current_documents() -> str:
    """(object_key, 11 fields) of every current post document of the lake."""
    docs = _objects(f"(SELECT object_key, body FROM {_CURRENT_LAKE} WHERE {_IS_POST_KEY})", "body")
    fields = ", ".join(
        f"{_lenient_int(f) if f in INT_FIELDS else _decoded(f)} AS {_q(f)}" for f in POST_FIELDS
    )
    return f"(SELECT object_key, {fields} FROM {docs} WHERE o IS NOT NULL)"


def _cleaned_rows(relation: str, count_rule) -> str:
    """Placeholders nulled, count parsed, index renamed, columns in serving order (object_key first)."""
    nulled = ", ".join(f"{_nullified(f)} AS {_q(f)}" for f in POST_FIELDS)
    base = f"(SELECT object_key, {nulled} FROM {relation})"
    return (
        f'(SELECT object_key, unique_id, "index" AS index_id, title, category, description, '
        f"{count_rule('follower_count')} AS follower_count, tag_list, is_image_or_video, image_src, downloaded, save_location "
        f"FROM {base})"
    )


def _cleaned_lake(count_rule) -> str:
    return _cleaned_rows(_current_documents(), count_rule)


CLEANED_LAKE_SQL = f"SELECT * FROM {_cleaned_lake(_count_exact)}"
CLEANED_LAKE_COMPAT_SQL = f"SELECT * FROM {_cleaned_lake(_count_compat)}"
_CLEANED = _cleaned_lake(_count_exact)

SOURCE_EXACT_COUNTS_SQL = f"SELECT \"index\", follower_count, {_count_exact('follower_count')} AS follower_count_value FROM pin_source"
SOURCE_COMPAT_COUNTS_SQL = f"SELECT \"index\", follower_count, {_count_compat('follower_count')} AS follower_count_value FROM pin_source"
SOURCE_NULLIFIED_SQL = (
    'SELECT "index", unique_id, category, '
    + f"{_nullified('title')} AS title, {_nullified('description')} AS description, "
    + f"{_nullified('follower_count')} AS follower_count, {_nullified('tag_list')} AS tag_list, is_image_or_video, "
    + f"{_nullified('image_src')} AS image_src, downloaded, save_location FROM pin_source"
)
SOURCE_RENAMED_SQL = (
    'SELECT "index" AS index_id, unique_id, category, title, description, follower_count, tag_list, '
    "is_image_or_video, image_src, downloaded, save_location FROM pin_source"
)
SOURCE_PROJECTED_SQL = (
    'SELECT unique_id, CAST("index" AS INTEGER) AS index_id, title, category, description, follower_count, tag_list, '
    "is_image_or_video, image_src, downloaded, save_location FROM pin_source"
)
SOURCE_SCAN_SQL = "SELECT * FROM pin_source"
SOURCE_PAGE_SQL = (
    'SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY "index") - 1 AS BIGINT) AS position, * FROM pin_source) '
    "WHERE position >= 37 AND position < 38"
)
SOURCE_SAMPLE_SQL = (
    "WITH n AS (SELECT count(*) AS rows FROM pin_source), "
    'numbered AS (SELECT CAST(row_number() OVER (ORDER BY "index") - 1 AS BIGINT) AS position, "index", unique_id, title FROM pin_source), '
    "draws AS (SELECT CAST(d AS BIGINT) AS draw, "
    "CAST(CAST(('0x' || substr(md5('100:' || CAST(d AS VARCHAR)), 1, 8)) AS UBIGINT) % (SELECT rows FROM n) AS BIGINT) AS position "
    "FROM range(1000) t(d) WHERE (SELECT rows FROM n) > 0) "
    'SELECT draw, position, "index", unique_id, title FROM draws JOIN numbered USING (position)'
)
SOURCE_ID_CONFLICTS_SQL = (
    'SELECT unique_id, count(*) AS "rows", list_sort(list("index")) AS indexes, '
    "count(DISTINCT {'c': category, 't': title, 'd': description, 'f': follower_count, 'g': tag_list, "
    "'m': is_image_or_video, 'i': image_src, 'w': downloaded, 's': save_location}) = 1 AS same_content "
    "FROM pin_source WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(*) >= 2"
)
_PLACEHOLDER_ROWS = " UNION ALL ".join(
    "SELECT '{c}' AS column_name, '{p}' AS placeholder, "
    "count(*) FILTER (WHERE {qc} = '{p}') AS exact_rows, "
    "count(*) FILTER (WHERE {qc} <> '{p}' AND lower(trim({qc})) = lower('{p}')) AS near_rows FROM pin_source".format(
        c=c, p=p.replace("'", "''"), qc=_q(c)
    )
    for c, ps in PLACEHOLDERS.items()
    for p in ps
)
PLACEHOLDER_COUNTS_SQL = _PLACEHOLDER_ROWS
COUNT_PARSE_FAILURES_SQL = (
    'SELECT follower_count, count(*) AS "rows" FROM pin_source WHERE follower_count IS NOT NULL '
    f"AND follower_count <> 'User Info Error' AND ({_count_exact('follower_count')}) IS NULL GROUP BY follower_count"
)

SERVING_TITLES_SQL = "SELECT unique_id, title FROM serving_posts"
SERVING_DISTINCT_SQL = (
    "SELECT unique_id, index_id, title, category, description, follower_count, tag_list, is_image_or_video, "
    "image_src, downloaded, save_location, count(*) AS copies FROM serving_posts GROUP BY ALL"
)

DECODED_MESSAGES_ALL_SQL = (
    f'SELECT "partition", "offset", "timestamp", {_decoded_fields()} FROM {_objects("pin_messages", "decode(value)")}'
)
FLATTENED_MESSAGES_SQL = f'SELECT {_decoded_fields()} FROM {_objects("pin_messages", "decode(value)")}'
LAKE_OBJECT_KEYS_SQL = (
    f'SELECT "partition", "offset", unique_id, \'events/event-\' || unique_id || \'.json\' AS object_key FROM '
    f"(SELECT \"partition\", \"offset\", CASE WHEN json_type(o, '$.\"unique_id\"') = 'VARCHAR' "
    f"THEN json_extract_string(o, '$.\"unique_id\"') END AS unique_id FROM {_objects(_DISTINCT_MESSAGES, 'decode(value)')}) "
    "WHERE unique_id IS NOT NULL"
)
LATEST_POST_SQL = (
    'SELECT unique_id, "partition", "offset", "timestamp", title, follower_count FROM '
    f'(SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _rn '
    f"FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL) WHERE _rn = 1"
)
HOT_POSTS_SQL = (
    f"WITH d AS (SELECT unique_id FROM {_DECODED_MESSAGES}), n AS (SELECT count(*) AS total FROM d) "
    "SELECT unique_id, count(*) AS messages, count(*) / (SELECT total FROM n) AS share FROM d "
    "WHERE unique_id IS NOT NULL GROUP BY unique_id HAVING count(*) >= 0.01 * (SELECT total FROM n)"
)
_ALL_NULL = " AND ".join(f"{_q(f)} IS NULL" for f in POST_FIELDS)
MEDIA_MIX_SQL = (
    "SELECT category, date_trunc('hour', timestamp) AS hour, count(*) AS messages, "
    "count(*) FILTER (is_image_or_video = 'image') / count(*) AS image_share, "
    f"count(*) FILTER (is_image_or_video = 'video') / count(*) AS video_share FROM {_DECODED_MESSAGES} GROUP BY 1, 2"
)
SERVING_REPLAYS_SQL = (
    "WITH m AS (SELECT partition, \"offset\", count(*) AS n FROM served_messages GROUP BY 1, 2) "
    "SELECT partition, sum(n)::BIGINT AS served_rows, count(*) AS messages, count(*) FILTER (n > 1) AS repeated_messages, "
    "sum(n - 1)::BIGINT AS repeated_rows, max(n) AS most_copies FROM m GROUP BY 1"
)
COMPACTED_CHANGES_SQL = (
    "SELECT DISTINCT c.* FROM serving_changes c JOIN (SELECT unique_id, max(epoch) AS epoch FROM serving_changes GROUP BY 1) "
    "USING (unique_id, epoch)"
)
HOURLY_VOLUME_SQL = (
    'SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS messages, '
    f"count(DISTINCT unique_id) AS posts, count(*) FILTER (WHERE {_ALL_NULL}) AS undecodable "
    f"FROM {_DECODED_MESSAGES} GROUP BY 1"
)
DAILY_NEW_POSTS_SQL = (
    'SELECT CAST(DATE \'1970-01-01\' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS day, category, '
    "count(*) AS new_posts FROM "
    '(SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS _rn '
    f"FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL) WHERE _rn = 1 GROUP BY 1, 2"
)
FOLLOWER_GROWTH_SQL = (
    f"WITH c AS (SELECT unique_id, \"timestamp\", \"partition\", \"offset\", {_count_exact('follower_count')} AS cnt "
    f"FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL) "
    'SELECT unique_id, arg_min(cnt, ("timestamp", "partition", "offset")) AS first_count, '
    'arg_max(cnt, ("timestamp", "partition", "offset")) AS last_count, '
    'arg_max(cnt, ("timestamp", "partition", "offset")) - arg_min(cnt, ("timestamp", "partition", "offset")) AS change, '
    "count(*) AS messages FROM c WHERE cnt IS NOT NULL GROUP BY unique_id HAVING count(*) >= 2"
)
_OTHER_FIELDS = [f for f in POST_FIELDS if f != "unique_id"]
POST_HISTORY_SQL = (
    "WITH m AS (SELECT *, {" + ", ".join(f"'{f}': {_q(f)}" for f in _OTHER_FIELDS) + "} AS content "
    f"FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL), "
    'f AS (SELECT *, lag(content) OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS prev, '
    'row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset") AS rn FROM m), '
    "v AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM content THEN 1 ELSE 0 END) "
    'OVER (PARTITION BY unique_id ORDER BY "timestamp", "partition", "offset" ROWS UNBOUNDED PRECEDING) AS version FROM f), '
    'g AS (SELECT unique_id, CAST(version AS BIGINT) AS version, min("timestamp") AS valid_from, count(*) AS messages FROM v GROUP BY 1, 2) '
    "SELECT unique_id, version, valid_from, lead(valid_from) OVER (PARTITION BY unique_id ORDER BY version) AS valid_to, messages FROM g"
)
LATE_MESSAGES_SQL = (
    'SELECT "partition", "offset", "timestamp", prior_max, epoch(prior_max) - epoch("timestamp") AS lateness_seconds FROM '
    '(SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max '
    f'FROM {_DISTINCT_MESSAGES}) WHERE "timestamp" < prior_max'
)
PARTITION_SUMMARY_SQL = (
    'SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, '
    'count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS redelivered, '
    'max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets, '
    'min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp FROM pin_messages GROUP BY topic, "partition"'
)
REDELIVERED_SQL = (
    'SELECT topic, "partition", "offset", count(*) AS copies FROM pin_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1'
)
OFFSET_RANGE_SQL = (
    f'SELECT "partition", "offset", "timestamp", value FROM {_DISTINCT_MESSAGES} WHERE "offset" >= 20 AND "offset" < 60'
)
_RESUME = (
    "(SELECT \"partition\", arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset "
    "FROM offset_commits WHERE consumer_group = 'serving-writer' GROUP BY \"partition\")"
)
RESUMED_MESSAGES_SQL = (
    f'SELECT m."partition", m."offset", m."timestamp", m.value FROM {_DISTINCT_MESSAGES} m LEFT JOIN {_RESUME} r '
    'ON m."partition" = r."partition" WHERE r.resume_offset IS NULL OR m."offset" >= r.resume_offset'
)
CONSUMER_LAG_SQL = (
    'WITH ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM pin_messages GROUP BY 1), '
    "groups AS (SELECT DISTINCT consumer_group FROM offset_commits), "
    'latest AS (SELECT consumer_group, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset '
    "FROM offset_commits GROUP BY 1, 2) "
    'SELECT g.consumer_group, e."partition", coalesce(l.committed_offset, 0) AS committed_offset, e.end_offset, '
    "e.end_offset - coalesce(l.committed_offset, 0) AS lag FROM groups g CROSS JOIN ends e "
    'LEFT JOIN latest l ON l.consumer_group = g.consumer_group AND l."partition" = e."partition"'
)
SCHEMA_DRIFT_SQL = (
    'SELECT field, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen FROM '
    f'(SELECT "timestamp", unnest(json_keys(o)) AS field FROM {_objects(_DISTINCT_MESSAGES, "decode(value)")} WHERE o IS NOT NULL) '
    "WHERE field NOT IN (" + ", ".join(f"'{f}'" for f in POST_FIELDS) + ") GROUP BY field"
)
DISTINCT_ENVELOPES_SQL = f'SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM {_DISTINCT_MESSAGES}'
LANDED_MESSAGES_SQL = (
    'SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType", '
    f'CAST(DATE \'1970-01-01\' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS ingest_date FROM {_DISTINCT_MESSAGES}'
)
FAN_OUT_SQL = f'SELECT "partition", "offset", true AS in_lake, true AS in_serving FROM {_DISTINCT_MESSAGES}'
SERVING_STREAM_SQL = (
    'SELECT "partition", "offset", unique_id, "index" AS index_id, '
    + f"{_nullified('title')} AS title, category, {_nullified('description')} AS description, "
    + f"{_nullified('follower_count')} AS follower_count, {_nullified('tag_list')} AS tag_list, is_image_or_video, "
    + f"{_nullified('image_src')} AS image_src, downloaded, save_location FROM {_DECODED_MESSAGES}"
)
FIRST_SEEN_SQL = (
    'SELECT unique_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS messages '
    f"FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL GROUP BY unique_id"
)
BURST_REPOSTS_SQL = (
    'SELECT unique_id, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS messages '
    f"FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3"
)
CATEGORY_RUNNING_SQL = (
    "SELECT day, category, messages, CAST(sum(messages) OVER (PARTITION BY category ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_messages FROM "
    '(SELECT CAST(DATE \'1970-01-01\' + CAST(floor(epoch("timestamp") / 86400) AS INTEGER) AS DATE) AS day, category, count(*) AS messages '
    f"FROM {_DECODED_MESSAGES} GROUP BY 1, 2)"
)

CAST_INT_FIELDS_SQL = (
    f"SELECT version_id, {_lenient_int('index')} AS \"index\", {_lenient_int('downloaded')} AS downloaded "
    f"FROM {_objects('lake_objects', 'body')} WHERE o IS NOT NULL"
)
LAKE_DOCUMENTS_SQL = (
    f"SELECT version_id, object_key, last_modified, {_decoded_fields()} FROM "
    f"{_objects(f'(SELECT * FROM lake_objects WHERE {_IS_POST_KEY})', 'body')} WHERE o IS NOT NULL"
)
STRAY_OBJECTS_SQL = (
    f"SELECT version_id, object_key, size_bytes, CASE WHEN NOT ({_IS_POST_KEY}) THEN 'not_post_key' ELSE 'unparseable' END AS problem "
    f"FROM {_objects('lake_objects', 'body')} WHERE NOT ({_IS_POST_KEY}) OR o IS NULL"
)
LATEST_VERSIONS_SQL = (
    "SELECT object_key, version_id, last_modified, size_bytes, versions FROM "
    "(SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC, version_id DESC) AS _rn, "
    "count(*) OVER (PARTITION BY object_key) AS versions FROM lake_objects) WHERE _rn = 1"
)
CATEGORY_COUNTS_SQL = (
    "SELECT category, count(*) AS posts, count(*) FILTER (WHERE is_image_or_video = 'image') AS image_posts, "
    "count(*) FILTER (WHERE is_image_or_video = 'video') AS video_posts, "
    "count(*) FILTER (WHERE is_image_or_video IS NULL OR is_image_or_video NOT IN ('image', 'video')) AS other_media_posts "
    f"FROM {_CLEANED} GROUP BY category"
)
TOP_FOLLOWED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY follower_count DESC, unique_id ASC NULLS LAST, object_key) AS INTEGER) AS rank, "
    f"object_key, unique_id, category, title, follower_count FROM {_CLEANED} WHERE follower_count IS NOT NULL "
    "ORDER BY rank LIMIT 100"
)
TOP_PER_CATEGORY_SQL = (
    "SELECT category, rank, object_key, unique_id, follower_count FROM "
    "(SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY follower_count DESC, unique_id ASC NULLS LAST, object_key) AS INTEGER) AS rank "
    f"FROM {_CLEANED} WHERE category IS NOT NULL AND follower_count IS NOT NULL) WHERE rank <= 3"
)
_TAGS = (
    f"(SELECT DISTINCT object_key, trim(t) AS tag FROM (SELECT object_key, unnest(string_split(tag_list, ',')) AS t FROM {_CLEANED} "
    "WHERE tag_list IS NOT NULL) WHERE trim(t) <> '')"
)
TOP_TAGS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY posts DESC, tag) AS INTEGER) AS rank, tag, posts FROM "
    f"(SELECT tag, count(*) AS posts FROM {_TAGS} GROUP BY tag) ORDER BY rank LIMIT 50"
)
TAG_PAIRS_SQL = (
    f"SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM {_TAGS} a JOIN {_TAGS} b "
    "ON a.object_key = b.object_key AND a.tag < b.tag GROUP BY 1, 2 HAVING count(*) >= 2"
)
IMAGE_HOSTS_SQL = (
    "SELECT lower(regexp_extract(image_src, '^https?://([^/?#]*)', 1)) AS host, count(*) AS posts, "
    f"count(*) FILTER (WHERE ends_with(image_src, '.mp4')) AS video_files FROM {_CLEANED} "
    "WHERE starts_with(image_src, 'http://') OR starts_with(image_src, 'https://') GROUP BY 1"
)
DUPLICATE_MEDIA_SQL = (
    "SELECT image_src, count(*) AS posts, list_sort(list(unique_id)) AS unique_ids FROM "
    f"(SELECT DISTINCT image_src, unique_id FROM {_CLEANED} WHERE unique_id IS NOT NULL AND image_src IS NOT NULL) "
    "GROUP BY image_src HAVING count(*) >= 2"
)
PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY unique_id ASC NULLS LAST, object_key) AS INTEGER) AS rank, * "
    f"FROM {_CLEANED} ORDER BY rank LIMIT 20"
)
RECONCILIATION_SQL = (
    "WITH s AS (SELECT DISTINCT unique_id FROM pin_source WHERE unique_id IS NOT NULL), "
    f"l AS (SELECT DISTINCT unique_id FROM {_CLEANED} WHERE unique_id IS NOT NULL) "
    "SELECT coalesce(s.unique_id, l.unique_id) AS unique_id, s.unique_id IS NOT NULL AS in_source, l.unique_id IS NOT NULL AS in_lake "
    "FROM s FULL OUTER JOIN l ON s.unique_id = l.unique_id WHERE s.unique_id IS NULL OR l.unique_id IS NULL"
)


def _check(field: str, obj: str = "o") -> tuple[str, str]:
    """(rejection reason or NULL, typed value) of one field under the strict post contract."""
    path = f"'$.\"{field}\"'"
    t = f"json_type({obj}, {path})"
    text = f"json_extract_string({obj}, {path})"
    if field in INT_FIELDS:
        reason = (
            f"CASE WHEN {t} IS NULL THEN 'missing:{field}' WHEN {t} = 'NULL' THEN 'null:{field}' "
            f"WHEN {t} IN ('UBIGINT', 'BIGINT') THEN CASE WHEN TRY_CAST({text} AS INTEGER) IS NULL THEN 'range:{field}' END "
            f"WHEN {t} = 'VARCHAR' THEN CASE WHEN NOT regexp_matches({text}, '^-?[0-9]+$') THEN 'type:{field}' "
            f"WHEN TRY_CAST({text} AS INTEGER) IS NULL THEN 'range:{field}' END "
            f"ELSE 'type:{field}' END"
        )
        value = f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'VARCHAR') THEN TRY_CAST({text} AS INTEGER) END"
        return reason, value
    reason = (
        f"CASE WHEN {t} IS NULL THEN 'missing:{field}' WHEN {t} = 'NULL' THEN 'null:{field}' "
        f"WHEN {t} <> 'VARCHAR' THEN 'type:{field}' END"
    )
    return reason, text


def _validated(relation: str, text: str, keep: str) -> str:
    """``keep`` columns, accepted, sorted reasons and the typed fields (NULL unless accepted)."""
    checks = {f: _check(f) for f in POST_FIELDS}
    reasons = (
        "CASE WHEN j IS NULL THEN ['malformed'] WHEN o IS NULL THEN ['not_object'] "
        "ELSE list_sort(list_filter([" + ", ".join(r for r, _ in checks.values()) + "], lambda x: x IS NOT NULL)) END"
    )
    inner = f"(SELECT {keep}, {reasons} AS reasons, " + ", ".join(
        f"{v} AS _t_{f}" for f, (_, v) in checks.items()
    ) + f" FROM {_objects(relation, text)})"
    return (
        f"(SELECT {keep}, len(reasons) = 0 AS accepted, reasons, "
        + ", ".join(f"CASE WHEN len(reasons) = 0 THEN _t_{f} END AS {_q(f)}" for f in POST_FIELDS)
        + f" FROM {inner})"
    )


_ROUTED = "(SELECT * FROM api_requests WHERE method = 'POST' AND path = '/pin/')"
VALIDATED_REQUESTS_SQL = f"SELECT * FROM {_validated(_ROUTED, 'body', 'request_id')}"
REJECTION_REASONS_SQL = (
    f"SELECT reason, count(*) AS requests FROM (SELECT unnest(reasons) AS reason FROM {_validated(_ROUTED, 'body', 'request_id')} "
    "WHERE NOT accepted) GROUP BY reason"
)
_VALIDATED_MESSAGES = _validated(_DISTINCT_MESSAGES, "decode(value)", '"partition", "offset", "timestamp", value')
QUARANTINED_MESSAGES_SQL = (
    f'SELECT "partition", "offset", "timestamp", reasons, value FROM {_VALIDATED_MESSAGES} WHERE NOT accepted'
)
_LANDED = (
    "(SELECT 'events/event-' || unique_id || '.json' AS object_key, "
    + ", ".join(_q(f) for f in POST_FIELDS)
    + ' FROM (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _rn '
    + f"FROM {_VALIDATED_MESSAGES} WHERE accepted) WHERE _rn = 1)"
)
_EXTENDED_LAKE = (
    f"(SELECT * FROM {_current_documents()} WHERE object_key NOT IN (SELECT object_key FROM {_LANDED}) "
    f"UNION ALL SELECT * FROM {_LANDED})"
)
DRAINED_LAKE_SQL = f"SELECT * FROM {_cleaned_rows(_EXTENDED_LAKE, _count_exact)}"
_MINUTE_CHECKS = _validated("api_requests", "body", "received_at, method, path")
API_MINUTES_SQL = (
    "SELECT to_timestamp(floor(epoch(received_at) / 60) * 60) AS minute, count(*) AS requests, "
    "count(*) FILTER (WHERE method = 'POST' AND path = '/pin/') AS routed, "
    "count(*) FILTER (WHERE method = 'POST' AND path = '/pin/' AND accepted) AS accepted, "
    "count(*) FILTER (WHERE method = 'POST' AND path = '/pin/' AND NOT accepted) AS rejected "
    f"FROM {_MINUTE_CHECKS} GROUP BY 1"
)
_SERVING_COLUMNS = (
    "unique_id, index_id, title, category, description, follower_count, tag_list, is_image_or_video, "
    "image_src, downloaded, save_location"
)
APPENDED_SERVING_SQL = (
    f"SELECT {_SERVING_COLUMNS} FROM serving_posts UNION ALL SELECT {_SERVING_COLUMNS} FROM ({SERVING_STREAM_SQL})"
)
_SERVING_WINNERS = (
    f"(SELECT {_SERVING_COLUMNS} FROM (SELECT s.*, row_number() OVER (PARTITION BY s.unique_id "
    'ORDER BY m."timestamp" DESC, m."partition" DESC, m."offset" DESC) AS _rn '
    f"FROM ({SERVING_STREAM_SQL}) s JOIN {_DISTINCT_MESSAGES} m "
    'ON s."partition" = m."partition" AND s."offset" = m."offset" WHERE s.unique_id IS NOT NULL) WHERE _rn = 1)'
)
UPSERTED_SERVING_SQL = (
    f"SELECT {_SERVING_COLUMNS} FROM serving_posts p WHERE p.unique_id IS NULL OR NOT EXISTS "
    f"(SELECT 1 FROM {_SERVING_WINNERS} w WHERE w.unique_id = p.unique_id) "
    f"UNION ALL SELECT {_SERVING_COLUMNS} FROM {_SERVING_WINNERS}"
)
_KEY_TYPES = (
    "(SELECT key AS field, CASE json_type(o, '$.\"' || replace(key, '\"', '\\\"') || '\"') "
    "WHEN 'NULL' THEN 'null' WHEN 'UBIGINT' THEN 'int' WHEN 'BIGINT' THEN 'int' WHEN 'DOUBLE' THEN 'num' "
    "WHEN 'BOOLEAN' THEN 'bool' ELSE 'other' END AS kind "
    f"FROM (SELECT o, unnest(json_keys(o)) AS key FROM {_objects('lake_objects', 'body')} WHERE o IS NOT NULL))"
)
LAKE_FIELD_TYPES_SQL = (
    "SELECT field, count(*) AS docs, CASE WHEN count(*) FILTER (WHERE kind <> 'null') = 0 THEN 'null' "
    "WHEN count(*) FILTER (WHERE kind = 'int') = count(*) FILTER (WHERE kind <> 'null') THEN 'bigint' "
    "WHEN count(*) FILTER (WHERE kind IN ('int', 'num')) = count(*) FILTER (WHERE kind <> 'null') THEN 'double' "
    "WHEN count(*) FILTER (WHERE kind = 'bool') = count(*) FILTER (WHERE kind <> 'null') THEN 'boolean' "
    f"ELSE 'string' END AS json_type FROM {_KEY_TYPES} GROUP BY field"
)


TRENDING_TAGS_SQL = (
    "WITH posts AS (SELECT CAST(date_trunc('week', \"timestamp\") AS DATE) AS week, unique_id, "
    f"{_nullified('tag_list')} AS tags FROM {_DECODED_MESSAGES} WHERE unique_id IS NOT NULL), "
    "counts AS (SELECT week, trim(t) AS tag, count(DISTINCT unique_id) AS posts FROM "
    "(SELECT week, unique_id, unnest(string_split(tags, ',')) AS t FROM posts) WHERE trim(t) <> '' GROUP BY 1, 2), "
    "gains AS (SELECT c.week, c.tag, c.posts, coalesce(b.posts, 0) AS previous_posts, c.posts - coalesce(b.posts, 0) AS gain "
    "FROM counts c LEFT JOIN counts b ON b.tag = c.tag AND b.week = c.week - 7 WHERE c.week - 7 IN (SELECT week FROM posts)) "
    "SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY gain DESC, tag) AS INTEGER) AS rank, tag, posts, "
    "previous_posts, gain FROM gains QUALIFY rank <= 20"
)
DELIVERY_TRACE_SQL = (
    "SELECT unique_id, count(*) FILTER (s = 1) AS source_rows, count(*) FILTER (s = 2) AS accepted_requests, "
    "count(*) FILTER (s = 3) AS messages, count(*) FILTER (s = 4) AS lake_documents, count(*) FILTER (s = 5) AS serving_rows, "
    "['api', 'topic', 'lake', 'serving'][list_min(list_filter([2, 3, 4, 5], "
    "lambda x: x > min(s) AND NOT list_contains(list(s), x))) - 1] AS stops_before FROM ("
    "SELECT unique_id, 1 AS s FROM pin_source "
    f"UNION ALL SELECT unique_id, 2 FROM {_validated(_ROUTED, 'body', 'request_id')} WHERE accepted "
    f"UNION ALL SELECT unique_id, 3 FROM {_DECODED_MESSAGES} UNION ALL SELECT unique_id, 4 FROM {_CLEANED} "
    "UNION ALL SELECT unique_id, 5 FROM serving_posts) WHERE unique_id IS NOT NULL GROUP BY unique_id"
)
RESUMED_LANDING_SQL = (
    "WITH arrived AS (SELECT \"partition\", \"offset\", \"timestamp\", "
    "max(\"timestamp\") OVER (PARTITION BY \"partition\" ORDER BY \"offset\") AS arrival FROM "
    "(SELECT DISTINCT \"partition\", \"offset\", \"timestamp\" FROM pin_messages)), "
    "taken AS (SELECT *, date_trunc('day', arrival) + INTERVAL 10 HOUR "
    "+ CASE WHEN arrival > date_trunc('day', arrival) + INTERVAL 10 HOUR THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS run_at FROM arrived) "
    "SELECT run_at, \"partition\", min(\"offset\") AS first_offset, max(\"offset\") AS last_offset, count(*) AS messages, "
    "count(*) FILTER (\"timestamp\" <= run_at - INTERVAL 1 DAY) AS late_messages FROM taken GROUP BY 1, 2"
)


def _version_documents() -> str:
    """Like ``_current_documents`` for every version of a post document, keyed by version_id instead."""
    docs = _objects(f"(SELECT version_id, body FROM lake_objects WHERE {_IS_POST_KEY})", "body")
    fields = ", ".join(f"{_lenient_int(f) if f in INT_FIELDS else _decoded(f)} AS {_q(f)}" for f in POST_FIELDS)
    return f"(SELECT version_id AS object_key, {fields} FROM {docs} WHERE o IS NOT NULL)"


# The whole lake as each run sees it, compared with the run before.
CLEAN_CHANGES_SQL = (
    "WITH cleaned AS MATERIALIZED (SELECT v.object_key AS version_id, v AS post FROM "
    f"(SELECT * FROM {_cleaned_rows(_version_documents(), _count_exact)}) v), "
    "runs AS (SELECT unnest(generate_series(date_trunc('day', min(last_modified)) - INTERVAL 14 HOUR, "
    "date_trunc('day', max(last_modified)) + INTERVAL 34 HOUR, INTERVAL 1 DAY)) AS run_at FROM lake_objects), "
    "seen AS (SELECT run_at, object_key, arg_max(version_id, {'t': last_modified, 'v': version_id}) AS version_id "
    "FROM runs JOIN lake_objects ON last_modified <= run_at GROUP BY 1, 2), "
    "posts AS MATERIALIZED (SELECT run_at, object_key, {"
    + ", ".join(f"'{c}': post.{c}" for c in _SERVING_COLUMNS.split(", "))
    + "} AS post FROM seen JOIN cleaned USING (version_id)), "
    "compared AS (SELECT coalesce(n.run_at, b.run_at + INTERVAL 1 DAY) AS run_at, coalesce(n.object_key, b.object_key) AS object_key, "
    "CASE WHEN b.object_key IS NULL THEN 'added' WHEN n.object_key IS NULL THEN 'removed' ELSE 'changed' END AS change, n.post AS post "
    "FROM posts n FULL JOIN posts b ON n.object_key = b.object_key AND n.run_at = b.run_at + INTERVAL 1 DAY "
    "WHERE n.post IS DISTINCT FROM b.post) "
    "SELECT run_at, object_key, change, "
    + ", ".join(f"post.{c}" for c in _SERVING_COLUMNS.split(", "))
    + " FROM compared WHERE run_at <= (SELECT max(run_at) FROM runs)"
)

REFERENCE_SQL: dict[str, str] = dict(
    {
        "batch_clean_lake": CLEANED_LAKE_SQL,
        "write_cleaned_partitioned": CLEANED_LAKE_SQL,
        "batch_clean_lake_compat": CLEANED_LAKE_COMPAT_SQL,
        "cast_int_fields": CAST_INT_FIELDS_SQL,
        "scan_lake_documents": LAKE_DOCUMENTS_SQL,
        "stray_lake_objects": STRAY_OBJECTS_SQL,
        "latest_lake_versions": LATEST_VERSIONS_SQL,
        "category_post_counts": CATEGORY_COUNTS_SQL,
        "top_followed_posts": TOP_FOLLOWED_SQL,
        "top_posts_per_category": TOP_PER_CATEGORY_SQL,
        "top_tags": TOP_TAGS_SQL,
        "tag_pair_counts": TAG_PAIRS_SQL,
        "image_host_counts": IMAGE_HOSTS_SQL,
        "duplicate_content_posts": DUPLICATE_MEDIA_SQL,
        "preview_cleaned_posts": PREVIEW_SQL,
        "source_lake_reconciliation": RECONCILIATION_SQL,
        "decode_message_payloads": DECODED_MESSAGES_ALL_SQL,
        "flatten_payload": FLATTENED_MESSAGES_SQL,
        "derive_lake_object_key": LAKE_OBJECT_KEYS_SQL,
        "latest_post_by_id": LATEST_POST_SQL,
        "stream_latest_post_state": LATEST_POST_SQL,
        "hot_post_detection": HOT_POSTS_SQL,
        "hourly_message_volume": HOURLY_VOLUME_SQL,
        "category_hourly_media_mix": MEDIA_MIX_SQL,
        "serving_replay_duplicates": SERVING_REPLAYS_SQL,
        "lake_compaction": COMPACTED_CHANGES_SQL,
        "daily_new_posts_by_category": DAILY_NEW_POSTS_SQL,
        "follower_growth_per_post": FOLLOWER_GROWTH_SQL,
        "post_change_history": POST_HISTORY_SQL,
        "late_messages": LATE_MESSAGES_SQL,
        "partition_offset_summary": PARTITION_SUMMARY_SQL,
        "redelivered_messages": REDELIVERED_SQL,
        "read_topic_offset_range": OFFSET_RANGE_SQL,
        "stream_restart_from_commits": RESUMED_MESSAGES_SQL,
        "consumer_lag_per_partition": CONSUMER_LAG_SQL,
        "schema_drift_fields": SCHEMA_DRIFT_SQL,
        "stream_topic_source": DISTINCT_ENVELOPES_SQL,
        "land_raw_messages": LANDED_MESSAGES_SQL,
        "stream_clean_to_serving": SERVING_STREAM_SQL,
        "stream_backlog_rate_limited": SERVING_STREAM_SQL,
        "stream_first_seen_posts": FIRST_SEEN_SQL,
        "stream_burst_reposts": BURST_REPOSTS_SQL,
        "stream_category_running_totals": CATEGORY_RUNNING_SQL,
        "scan_source_table": SOURCE_SCAN_SQL,
        "nullify_placeholders": SOURCE_NULLIFIED_SQL,
        "parse_follower_count": SOURCE_EXACT_COUNTS_SQL,
        "parse_follower_count_compat": SOURCE_COMPAT_COUNTS_SQL,
        "rename_index_column": SOURCE_RENAMED_SQL,
        "project_post_columns": SOURCE_PROJECTED_SQL,
        "page_source_rows": SOURCE_PAGE_SQL,
        "sample_source_with_replacement": SOURCE_SAMPLE_SQL,
        "source_id_conflicts": SOURCE_ID_CONFLICTS_SQL,
        "placeholder_counts_by_column": PLACEHOLDER_COUNTS_SQL,
        "follower_count_parse_failures": COUNT_PARSE_FAILURES_SQL,
        "query_serving_titles": SERVING_TITLES_SQL,
        "serving_distinct_rows": SERVING_DISTINCT_SQL,
        "validate_post_requests": VALIDATED_REQUESTS_SQL,
        "rejection_reason_counts": REJECTION_REASONS_SQL,
        "quarantine_bad_messages": QUARANTINED_MESSAGES_SQL,
        "drain_then_clean": DRAINED_LAKE_SQL,
        "stream_api_acceptance_per_minute": API_MINUTES_SQL,
        "append_serving_rows": APPENDED_SERVING_SQL,
        "upsert_serving_latest": UPSERTED_SERVING_SQL,
        "infer_lake_schema": LAKE_FIELD_TYPES_SQL,
        "stream_fan_out_lake_and_serving": FAN_OUT_SQL,
        "weekly_trending_tags": TRENDING_TAGS_SQL,
        "post_delivery_trace": DELIVERY_TRACE_SQL,
        "daily_resumed_landing": RESUMED_LANDING_SQL,
        "daily_clean_changes": CLEAN_CHANGES_SQL,
    }
)
