"""DuckDB reference SQL for the word count stages' output after all input is processed."""

from trug.streaming.words_sql import WORDS

STREAM_SOURCE_SQL = "SELECT * FROM topic_message"

STREAM_VALUES_SQL = "SELECT arrived_at, msg_value FROM topic_message"

STREAM_TOKENS_SQL = f"WITH {WORDS} SELECT arrived_at, word FROM words"
