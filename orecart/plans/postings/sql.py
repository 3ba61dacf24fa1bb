"""Reference DuckDB queries over the input tables, used by tests to verify the posting jobs."""

from orecart.sources.tables import POSTING_COLUMNS

VALID_POSTINGS = """
SELECT * FROM job_postings
WHERE telecommuting IN ('0', '1') AND has_company_logo IN ('0', '1')
  AND has_questions IN ('0', '1') AND fraudulent IN ('0', '1')
"""

NULL_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           n_null / nullif(n_rows, 0) AS null_ratio, n_null * 100 > n_rows AS sparse
    FROM ({VALID_POSTINGS})
    """ for name in POSTING_COLUMNS)

DENSE_VALUES = " UNION ALL ".join(f"""
    SELECT job_id, '{name}' AS column_name, {name} AS column_value FROM ({VALID_POSTINGS})
    QUALIFY count({name}) OVER () * 100 >= count(*) OVER () * 99
    """ for name in POSTING_COLUMNS[1:])

WORDS = rf"""
SELECT job_id, clean_title, clean_description,
       list_filter(string_split(coalesce(clean_title, ''), ' '), lambda w: w <> '' AND w NOT IN stops) AS title_words,
       list_filter(string_split(coalesce(clean_description, ''), ' '), lambda w: w <> '' AND w NOT IN stops)
           AS description_words
FROM (
    SELECT job_id, lower(trim(regexp_replace(title, '\W+', ' ', 'g'))) AS clean_title,
           lower(trim(regexp_replace(description, '\W+', ' ', 'g'))) AS clean_description,
           (SELECT coalesce(list(word), []) FROM stop_words WHERE lang = 'en') AS stops
    FROM ({VALID_POSTINGS})
)
"""

_ENCODED_COLUMNS = (
    "fraudulent telecommuting has_company_logo has_questions "
    "employment_type required_experience required_education industry job_function"
).split()

CATEGORY_CODES = (
    f"SELECT job_id, {', '.join(f'{name}_code' for name in _ENCODED_COLUMNS)} FROM ({VALID_POSTINGS})"
    + "".join(f"""
    LEFT JOIN (
        SELECT {name}, (row_number() OVER (ORDER BY count(*) DESC, {name}) - 1)::INTEGER AS {name}_code
        FROM ({VALID_POSTINGS}) WHERE {name} IS NOT NULL GROUP BY {name}
    ) USING ({name})
    """ for name in _ENCODED_COLUMNS)
)
