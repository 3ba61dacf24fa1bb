"""Synthetic test rows covering the edge cases allowed in each input table."""

from datetime import datetime

from orecart.sources.tables import POSTING_COLUMNS, TWEET_COLUMNS

LARGE_ID = 2**62 + 1
MAX_INT32 = 2**31 - 1
LINKS = '<a href="x"><li><a href="a.html"><li><a href=""><li><a href="gone.html"><li><a href="a.html"'
BODY_END = '<div class="textNav"><a href="#top">'


def make_posting_row(job_id: str, **fields) -> tuple:
    defaults = {
        "title": "Clerk",
        "description": "Files the mail",
        "location": "XA",
        "industry": "Post",
    }
    flags = {
        "telecommuting": "0",
        "has_company_logo": "1",
        "has_questions": "0",
        "fraudulent": "0",
    }
    return tuple(
        map((defaults | flags | fields | {"job_id": job_id}).get, POSTING_COLUMNS)
    )


def make_tweet_row(
    tweet_id: str | None,
    text: str | None,
    created_at: str = "2024-06-01 10:00:00",
    **fields,
) -> tuple:
    values = fields | {"tweet_id": tweet_id, "tweet": text, "created_at": created_at}
    return tuple(values.get(name, "x") for name in TWEET_COLUMNS)


def _make_page_row(name: str, html: str | None, day: int = 1) -> tuple:
    return f"https://archive.example/{name}", datetime(2027, 1, day), html


TABLES = {
    "order_book": [
        (1, 5, 450, 1.02, 1.04, 1.01, 1.05, 4, 1, 2, 2),
        *[(1, 5, 0, 1.0, 1.2, 0.9, 1.3, 1, 3, 5, 7)] * 3,
        (1, 5, 150, 1.0, 1.1, None, None, 0, 0, None, None),
        (1, 5, 300, 1.1, 1.0, 0.9, 1.2, 2, 2, 1, 1),
        (1, 6, 599, 0.0, 0.0, None, None, 1, 1, None, None),
        (LARGE_ID, -7, 10, 1.0, 1.1, 0.9, 1.2, *[MAX_INT32] * 4),
        (LARGE_ID, -7, 20, -1.0, 0.5, 0.8, 1.2, 1, 9, 3, 4),
        (LARGE_ID, -7, 500, 1.0, 1.3, 0.8, 1.4, 1, 9, 3, 4),
        (2, 5, 99, 1.0, 1.1, 0.9, 1.2, 1, 1, 1, 1),
    ],
    "trades": [
        *[(1, 5, 0, 1.0, 9, 2)] * 2,
        (1, 5, 450, 2.0, 3, None),
        (1, 5, 150, 0.0, 4, 1),
        (1, 5, 200, 1.5, 8, 3),
        *[(1, 6, second, 0.1, 5, None) for second in (1, 2, 3)],
        (LARGE_ID, -7, 1, 1.0, MAX_INT32, MAX_INT32),
        (LARGE_ID, -7, 599, 1.1, MAX_INT32, MAX_INT32),
        (3, 5, 100, 1.0, 1, 0),
    ],
    "volatility_targets": [
        (1, 5, " 2.5e-3\t"),
        (1, 6, "0"),
        (1, 7, "0.004"),
        (2, 5, "NaN"),
        (3, 5, "1e999"),
        (3, 6, None),
        (LARGE_ID, -7, ".01"),
    ],
    "ratings": [
        (1, 10, 2.0, 1),
        *[(1, 10, 4.0, 2)] * 2,
        (1, 10, 3.0, 2),
        (1, 10, None, 3),
        (1, 20, 0.0, 1),
        (1, LARGE_ID, 5.0, 1),
        (2, 10, 7.0, 1),
        (2, 20, float("nan"), 1),
        (3, 99, 1.5, 1),
        *[
            (LARGE_ID + user, movie, 3.0 + user * movie % 3 / 2, 1)
            for user in range(7)
            for movie in (10, 31, 99)
        ],
    ],
    "movies": [
        (10, "Twice (1999)", "Farce|Heist|Farce|"),
        (20, "Blank", ""),
        (31, "Blank", None),
        (40, "Unrated", "(unlisted)| farce"),
        (LARGE_ID, "Wide", "Heist|Épopée"),
    ],
    "job_postings": [
        make_posting_row("1"),
        make_posting_row(
            "2",
            title="Café & THE bar_2",
            description=None,
            fraudulent="1",
            has_company_logo="0",
        ),
        make_posting_row("3", title="?!", description="", industry=""),
        make_posting_row(
            "4",
            title=None,
            description='Line\r\nbreak, "quoted"',
            industry="post",
            department="Mail",
        ),
        make_posting_row("5", telecommuting=" 1"),
        make_posting_row("6", has_questions=None),
        make_posting_row("7", fraudulent="Permanent"),
    ],
    "tweets": [
        *[
            make_tweet_row(
                "1",
                "The GOOD day [an aside] #great https://x.example/a <b>is</b> @some_one 2day",
            )
        ]
        * 2,
        make_tweet_row("1", "it is bad, bad and fine", "2024-06-01 10:59:59"),
        make_tweet_row("2", "la casa de el niño \N{FIRE}", "2024-02-30 10:00:00"),
        make_tweet_row("3", "the and", "2024-06-01 24:00:00"),
        make_tweet_row("4", "", "2024-6-1 10:00:00"),
        make_tweet_row("5", "[torn\naside] zork", "2024-03-10 02:30:00"),
        make_tweet_row(
            "6", "a tenth fifth third", "2024-02-29 23:59:59", lat="NaN", lon=""
        ),
        make_tweet_row("7", "the good", "2024-06-01 10:00:60"),
        make_tweet_row("8", "the good", "2024-06-01 10:00:00\n"),
        make_tweet_row("9", None),
        make_tweet_row(None, "the good"),
    ],
    "documents": [
        (1, "The cat and LA", "en"),
        (2, None, "en"),
        (3, "...", None),
        (4, "zork", "es"),
        (5, "de la", None),
    ],
    "speeches": [
        (
            "a/2009.txt",
            "<p>Ore cart CART, the ore-cart.</p>\r\n" * 3
            + "Rare\N{NO-BREAK SPACE}word: 3.5 <P> Éa\vz..",
        ),
        ("b/2009.txt", "ore cart. Lamp"),
        ("a/2010.txt", "ore ore lamp " + "pick shovel; " * 4),
        ("a/2014.txt", "lamp " * 9 + "\N{FULLWIDTH TILDE} \N{FIRE} " * 3),
        ("a/2026.txt", "ore"),
        ("a/2008.txt", "ore cart"),
        ("a/2011-draft.txt", "cart ore"),
        ("9.txt", "the"),
        ("c/2012.txt", ""),
    ],
    "speech_pages": [
        _make_page_row("index.html", '<li><a href="old.html">'),
        *[_make_page_row("index.html", LINKS, 2)] * 2,
        _make_page_row("index.html", None, 3),
        _make_page_row("bare/index.html", "<ul></ul>"),
        _make_page_row("a.html", f"<h3>May 1, 1999</h3>old{BODY_END}"),
        _make_page_row(
            "a.html",
            f"</h3>{BODY_END}<h3>May 1, 2010</h3>\n<h3>Étape</h3>{BODY_END}more{BODY_END}",
            2,
        ),
        _make_page_row("myindex.html", f"<h3>June 2, 2010</h3>{BODY_END}"),
        _make_page_row("gone.html", None),
        _make_page_row("cut.html", f"{BODY_END}<h3>May 1, 2010</h3>text"),
        _make_page_row("open.html", "<h3>May 1, 2010"),
        _make_page_row("commas.html", f"<h3>Monday, May 1, 2010</h3>text{BODY_END}"),
        _make_page_row("break.html", f"<h3>May 1, 2010\n</h3>text{BODY_END}"),
    ],
    "stop_words": [
        *[(word, "en") for word in ("a", "and", "is", "it", "not", "the", "very")],
        *[(word, "es") for word in ("a", "de", "el", "la")],
        *[(word, "fr") for word in ("de", "la")],
    ],
    "sentiment_lexicon": [
        ("good", 0.6),
        ("great", 0.9),
        ("bad", -0.7),
        ("fine", 0.0),
        ("the", 1.0),
        ("tenth", 0.1),
        ("fifth", 0.2),
        ("third", -0.3),
    ],
}
