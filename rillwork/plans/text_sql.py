"""Expected results of the text plans, in DuckDB SQL."""


def _tokenize(text: str) -> str:
    """Return a SQL expression that splits `text` into lower-case words.

    Full Unicode case mapping turns a dotted capital I into two characters. DuckDB's `lower` does not,
    so it is replaced explicitly.
    """
    return f"regexp_extract_all(lower(replace({text}, chr(304), 'i' || chr(775))), '[a-z0-9_]+')"


OCCURRENCES_CTE = f"""
occurrences AS (
    SELECT line_id, arrived_at, unnest(words) AS word, generate_subscripts(words, 1)::int AS word_no
    FROM (SELECT *, {_tokenize("line_text")} AS words FROM text_lines)
)"""

LINE_ECHO_JOB = (
    "SELECT line_id, line_text AS printed FROM text_lines WHERE line_text IS NOT NULL"
)

WORD_COUNT_JOB = f"""
WITH {OCCURRENCES_CTE}
SELECT line_id, word_no, word,
       row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, word_no) AS running_count
FROM occurrences"""

WORD_COUNT_RUNNING_STREAM = WORD_COUNT_JOB

WORD_COUNT_FINAL = f"""
SELECT word, count(*) AS word_count FROM (SELECT unnest({_tokenize("text")}) AS word FROM documents) GROUP BY word"""

WORD_COUNT_STREAM_UPSERT = f"""
WITH {OCCURRENCES_CTE}
SELECT word, count(*) AS word_count, epoch_ms(max(arrived_at)) AS last_seen_ms FROM occurrences GROUP BY word"""
