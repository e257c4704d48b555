"""DuckDB reference SQL for the word count streams' output after all input is processed."""

WORDS = "words AS (SELECT *, unnest(string_split(msg_value, ' ')) AS word FROM topic_message)"

STREAM_WORD_COUNTS_SQL = f"""
WITH {WORDS}
SELECT time_bucket(INTERVAL 2 SECONDS, arrived_at) AS batch_start, word, count(*) AS word_count
FROM words GROUP BY ALL"""

STREAM_WORD_TOTALS_SQL = f"""
WITH {WORDS}
SELECT word, count(*) AS word_count, count(DISTINCT message_id) AS message_count,
    max(arrived_at) AS last_seen
FROM words GROUP BY word"""

STREAM_TRENDING_WORDS_SQL = """
WITH words AS (
    SELECT date_trunc('minute', sent_at) AS minute_start,
        unnest(string_split(msg_value, ' ')) AS word
    FROM (SELECT DISTINCT msg_key, msg_value, sent_at FROM topic_message)
    WHERE sent_at IS NOT NULL
)
SELECT minute_start,
    row_number() OVER (PARTITION BY minute_start ORDER BY count(*) DESC, word)::INT AS place,
    word, count(*) AS word_count
FROM words GROUP BY minute_start, word QUALIFY place <= 10"""
