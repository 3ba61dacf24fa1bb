"""DuckDB reference queries over the input tables, used by tests to verify the speech jobs."""

_STOP_LIST = "(SELECT word FROM stop_words WHERE lang = 'en')"
_YEAR = "TRY_CAST(regexp_extract(path, '(?s)([0-9]{4}).{4}$', 1) AS INTEGER)"

_LATEST_FETCHES = "SELECT url, arg_max(html, fetched_at) AS html FROM speech_pages WHERE html IS NOT NULL GROUP BY url"

INDEX_LINKS = f"""
SELECT url AS index_url, link_no::INTEGER AS link_no, url[:-11] || target AS link_url,
       link_url IN (SELECT url FROM speech_pages WHERE html IS NOT NULL) AS fetched
FROM (
    SELECT url, unnest(targets) AS target, generate_subscripts(targets, 1) AS link_no
    FROM (SELECT url, regexp_extract_all(html, '<li><a href="([^"]+)"', 1) AS targets FROM ({_LATEST_FETCHES}))
    WHERE url LIKE '%/index.html'
)
"""

PAGE_EXTRACT = f"""
SELECT url, status, CASE WHEN status = 'ok' THEN year::INTEGER END AS year,
       CASE WHEN status = 'ok' THEN body END AS body
FROM (
    SELECT url, regexp_extract(regexp_extract(html, '(?s)<h3>(.*?)</h3>', 1), '(?s), (.*)', 1) AS year,
           regexp_extract(html, '(?s)<h3>.*?</h3>(.*?)<div class="textNav"><a href="#top">', 1) AS body,
           CASE WHEN html NOT LIKE '%<h3>%</h3>%' THEN 'no_heading'
                WHEN html NOT LIKE '%<h3>%</h3>%<div class="textNav"><a href="#top">%' THEN 'no_end'
                WHEN NOT regexp_full_match(year, '[0-9]{{4}}') THEN 'bad_year'
                ELSE 'ok' END AS status
    FROM ({_LATEST_FETCHES}) WHERE url NOT LIKE '%/index.html'
)
"""

CATALOGUE = f"""
SELECT path, {_YEAR} AS year, content[:10] AS preview, length(content) AS n_chars, content
FROM speeches WHERE content <> ''
"""

SENTENCES = rf"""
SELECT path, (number - 1)::INTEGER AS sentence_no, sentence,
       list_filter(string_split(sentence, ' '), lambda word: NOT list_contains(stops, word)) AS words
FROM (
    SELECT path, generate_subscripts(pieces, 1) AS number, trim(unnest(pieces), ' ') AS sentence,
           (SELECT coalesce(list(word), []) FROM {_STOP_LIST}) AS stops
    FROM (
        SELECT path, regexp_replace(content, '<p>|</p>|[-,!()"''?;:]', ' ', 'g') AS bare,
               string_split(lower(regexp_replace(bare, '[[:space:]]+', ' ', 'g')), '.') AS pieces
        FROM speeches
    )
)
WHERE sentence <> ''
"""

_OCCURRENCES = f"SELECT path, sentence_no, unnest(words) AS word FROM ({SENTENCES})"

ALL_PAIR_COUNTS = f"""
WITH occurrences AS MATERIALIZED ({_OCCURRENCES})
SELECT a.word AS left_word, b.word AS right_word, count(*) AS pair_count
FROM occurrences a JOIN occurrences b USING (path, sentence_no) WHERE a.word < b.word GROUP BY 1, 2
"""

FREQUENT_PAIR_COUNTS = f"SELECT * FROM ({ALL_PAIR_COUNTS}) WHERE pair_count > 5"

_PAIR_STATISTICS = f"""
WITH shares AS (SELECT word, count(*) AS n, n / sum(count(*)) OVER () AS share FROM ({_OCCURRENCES}) GROUP BY word),
     pairs AS (SELECT *, pair_count / sum(pair_count) OVER () AS support FROM ({ALL_PAIR_COUNTS}))
SELECT left_word, right_word, pair_count, a.n AS left_count, support, a.share AS left_share,
       support / a.share AS pba, b.share AS right_share
FROM pairs JOIN shares a ON a.word = left_word JOIN shares b ON b.word = right_word WHERE pair_count > 5
"""

FREQUENT_PAIRS = f"SELECT * EXCLUDE (right_share) FROM ({_PAIR_STATISTICS})"

LEFT_LIFT = f"""
SELECT left_word, right_word, pba, support / (left_share * left_share) AS lift FROM ({_PAIR_STATISTICS}) WHERE lift > 3
"""

STANDARD_LIFT = f"""
SELECT left_word, right_word, pair_count, support / (left_share * right_share) AS lift
FROM ({_PAIR_STATISTICS}) WHERE lift > 3
"""

YEARLY_FREQUENCIES = f"""
SELECT year, word, count(*) AS word_count, count(DISTINCT path) AS n_speeches
FROM (
    SELECT path, {_YEAR} AS year, lower(regexp_replace(content, '<p>|</p>|[-.,!()"''?;]', ' ', 'g')) AS bare,
           unnest(string_split_regex(bare, '[[:space:]]')) AS word
    FROM speeches
)
WHERE year >= 2009 AND word <> '' AND word NOT IN {_STOP_LIST} GROUP BY 1, 2
"""

YEARLY_COUNTS = f"SELECT year, word, word_count FROM ({YEARLY_FREQUENCIES})"

PERIOD_STATISTICS = f"""
SELECT word, start || '-' || (start + 4) AS period, list(word_count ORDER BY year) AS year_counts,
       avg(word_count) AS avg_count,
       CASE WHEN count(*) = 1 THEN max(word_count) ELSE round(stddev_pop(word_count), 2) END AS stddev_count
FROM ({YEARLY_COUNTS}) JOIN (VALUES (2009), (2013), (2017), (2021)) periods(start) ON year BETWEEN start AND start + 3
GROUP BY word, start
"""

BURSTS = f"""
SELECT word, period, year AS next_year, avg_count, stddev_count, word_count AS next_count
FROM ({PERIOD_STATISTICS}) JOIN ({YEARLY_COUNTS}) USING (word)
WHERE year = period[:4]::INTEGER + 5 AND word_count > avg_count + 2 * stddev_count
"""
