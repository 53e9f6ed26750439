"""Generate a small test archive of edge cases. All data, including corrupt files, is synthetic."""

import json
import random
import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2024, 1, 1, tzinfo=UTC)
BATCHES = (2, 3, 7)

TAXONOMY = [
    {
        "category": "Fire",
        "keywords": ["ARSON", "blaze", "arsonist", "", None, "open flame"],
    },
    None,
    {"keywords": ["rumour"]},
    {
        "category": "Nets & Bots/1",
        "keywords": ["botnet", "c++ (lure)", "Blaze", "émeute", "50%_"],
    },
    {"category": "Spam", "keywords": None},
    {
        "category": "Rude",
        "keywords": ["oaf", "aa", "bogus ", "it's ${x}\\", "never seen", "🔥"],
    },
]
OLDER_TAXONOMY = [
    {"category": "Rude", "keywords": ["oaf", "storm"]},
    {"category": "Fire", "keywords": ["arson", "blaze"]},
]

_FILLER_WORDS = "ferry market council harbour school weather bridge night".split()
_KEYWORD_VARIANTS = (
    "Arson|PARSONS|blaze|arsonist|open flame|open  flame|BOTNET|c++ (lure)|cxx lure|Émeute|emeute|"
    "50%_|50 x|loaf|oaf|_oaf_|oaf9|𝐀oaf|aaaaa|bogus|bogus |it's ${x}\\|storm|rumour|🔥|smoke"
).split("|")
_DATES = (
    "January 5, 2024| jan 05, 2024 |5-JAN-24|2024-01-05|May 1, 1999|29-Feb-24|31-Dec-99|"
    "February 30, 2024|2024-1-5|5-January-24|Sept 1, 2024|January 5, 2024\n|| |🙂 soon|007|1e5|"
    + "very long prose " * 12
).split("|") + [None]

_SYMBOLS = " ABCDEFGHIJKLMNOPQRSTUVWXYZ+()%_"
GLYPHS = {
    symbol: (
        "0" * 48 if symbol == " " else f"{random.Random(symbol).getrandbits(48):048b}"
    )
    for symbol in _SYMBOLS
}


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def taxonomy_json(categories) -> str:
    return json.dumps({"threat_categories": categories}, indent=1, ensure_ascii=False)


def build_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def build_png_file(header: tuple, scanlines: bytes) -> bytes:
    """Build a PNG from header fields and filtered scanlines, using two IDAT chunks."""
    compressed = zlib.compress(scanlines)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            build_png_chunk(b"IHDR", struct.pack(">IIBBBBB", *header)),
            build_png_chunk(b"tEXt", b"Comment\0made up"),
            build_png_chunk(b"IDAT", compressed[:5]),
            build_png_chunk(b"IDAT", compressed[5:]),
            build_png_chunk(b"IEND", b""),
        ]
    )


def encode_png(pixels: np.ndarray, filters=(0,)) -> bytes:
    """Encode a (height, width, channels) array as PNG, cycling through the given row filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    closest = np.abs(left + up - upper_left - neighbours).argmin(axis=0)
    predictors = [0 * left, left, up, (left + up) // 2, np.choose(closest, neighbours)]
    filter_types = [filters[y % len(filters)] for y in range(height)]
    scanlines = b"".join(
        bytes([filter_type])
        + ((pixels[y] - predictors[filter_type][y]) % 256).astype(np.uint8).tobytes()
        for y, filter_type in enumerate(filter_types)
    )
    return build_png_file(
        (width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0), scanlines
    )


def page(text: str, channels: int = 1, filters=(0,), specks: int = 0) -> bytes:
    """Render text as a PNG scan using `GLYPHS`, with padding on the right and bottom."""
    lines = text.split("\n")
    ink_mask = np.zeros((8 * len(lines) + 3, 6 * max(map(len, lines)) + 2), bool)
    for y, line in enumerate(lines):
        for x, symbol in enumerate(line):
            bits = np.array([digit == "1" for digit in GLYPHS[symbol]])
            ink_mask[8 * y : 8 * y + 8, 6 * x : 6 * x + 6] = bits.reshape(8, 6)
    rng = np.random.default_rng(len(text))
    ink_mask.flat[rng.choice(ink_mask.size, specks, replace=False)] ^= True
    shades = rng.integers(0, 100, (*ink_mask.shape, channels))
    return encode_png(
        np.where(ink_mask[..., None], shades, 255 - shades).astype(np.uint8), filters
    )


def write_archive(folder: Path) -> Path:
    rng = random.Random(7)
    articles = _make_articles(rng)
    tables = {
        "news_articles": articles,
        "news_files": _make_news_files(rng),
        "image_files": _make_image_files(rng),
        "taxonomy_files": _make_taxonomy_files(),
        "watch_terms": _make_watch_terms(),
        "glyphs": [
            {"symbol": symbol, "bitmap": bitmap}
            for symbol, bitmap in {**GLYPHS, "a": GLYPHS["A"], "!": "0" * 47}.items()
        ],
        "article_reviews": _make_reviews(rng, articles),
        "reader_posts": [
            {
                "post_id": post_id,
                "batch_no": 1 + post_id % 2,
                "received_at": START,
                "title": title,
            }
            for post_id, title in enumerate(
                [None, "", "ARSON", "4r$on", "4r$on", "car song"]
            )
        ],
        "pages": [
            {
                "page_id": page_id,
                "url": rng.choice(["https://a.invalid", None]),
                "html": html,
            }
            for page_id, html in enumerate(
                [
                    None,
                    "",
                    "<p\nclass='arson'>an OAF</p>",
                    "bot<b>net",
                    "1 < 2 blaze",
                    "a>b<<c>é<",
                ]
            )
        ],
        "documents": [
            {
                "doc_id": doc_id,
                "text": _random_phrase(rng),
                "lang": "en",
                "source": "s",
                "n_chars": 1,
            }
            for doc_id in range(20)
        ],
        "conversations": [
            {
                "conv_id": index // 3,
                "turn": index % 2,
                "role": "user",
                "text": _random_phrase(rng),
            }
            for index in range(20)
        ],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        if "batch_no" in table.column_names:
            column_index = table.column_names.index("batch_no")
            table = table.set_column(
                column_index, "batch_no", table["batch_no"].cast(pa.int32())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def _random_phrase(rng: random.Random, length: int = 4) -> str | None:
    if rng.random() < 0.12:
        return rng.choice([None, "", "  ", "\t", "123"])
    words = rng.choices(_FILLER_WORDS, k=length)
    words += rng.choices(_KEYWORD_VARIANTS, k=rng.choice([0, 0, 1, 2]))
    return " ".join(rng.sample(words, len(words)))


def _make_articles(rng: random.Random) -> list[dict]:
    contents = [
        [
            _random_phrase(rng),
            _random_phrase(rng, 12),
            rng.choice(["local", " Local ", "sport", "", None]),
            rng.choice(_DATES),
        ]
        for _ in range(150)
    ]
    contents += rng.choices(contents, k=25)
    # Rows with different field values but the same row hash.
    contents += [
        ["oaf", None, "b", None],
        [None, "oaf", "b", None],
        ["oaf||b", None, None, None],
    ]
    contents += [
        [None] * 4,
        ["", None, None, None],
        ["x" * 370, "y " * 30_000 + "BOTNET", "", ""],
    ]
    # A hot-key headline, a repost chain starting at a threat, and words that co-occur with threats.
    contents += [
        ["Blaze again", f"body {n % 9}", None, "2024-01-09"] for n in range(90)
    ]
    contents += [
        [f"link {(n + 1) // 2}", f"chain {n // 2}", None, None] for n in range(24)
    ]
    contents += [
        ["arson link", "chain 0", None, None],
        ["botnet link", "chain 11", None, None],
    ]
    contents += [
        [f"oaf smoke {n}" + " ash" * (n < 9), None, None, None] for n in range(22)
    ]
    contents += [[f"smoke ash {n}", None, None, None] for n in range(12)]
    ids = rng.sample(range(-5, 10_000), len(contents))
    return [
        {
            "article_id": article_id,
            "batch_no": rng.choice(BATCHES),
            "received_at": at(days=rng.choice([0, 1, 2, 8, 9, 9, 9, 23]))
            + timedelta(
                hours=rng.randrange(0, 24, 6), microseconds=rng.choice([0, 0, 1])
            ),
            **dict(zip(("title", "text", "subject", "date"), content)),
        }
        for article_id, content in zip(ids, contents)
    ]


def _make_news_files(rng: random.Random) -> list[dict]:
    header = "title,text,subject,date"
    contents = [
        f'{header}\nArson,"one, ""two""\r\nthree",local,2024-01-05\n\nshort,record\n a ,b\\,"",\n',
        f'{header}\r\nArson,"one, ""two""\r\nthree",local,2024-01-05\r\n'
        '5" oaf,b,c,d,extra\r\nq",r,s,t',
        f'\n\n{header}\noaf,,b,\n,oaf,b,\n,,,\n""\nbotnet,"cut off\nin a quote,x,y\n',
        f'"title","text","subject","date"\n"a"b,é🔥,lone\rreturn,""""\n',
        'title,text,subject,"date',
        header,
        "",
        "\r\n",
        "date,title,title,views\nd,first,second,+12\nd,,x,9223372036854775808\nd,t,x,1.0\n",
        "views,score,verified,,big,empty\n1,1.5e3,TRUE,x,2147483648,\n-2147483648,.5,false,1,7,\n",
        "a,b,c,d\n1.,1 ,n/a,٣\n+1,2,true,4\nbad\n",
        f"Title,text,subject,date\n{_random_phrase(rng)},b,c,d\n",
    ]
    contents.append(contents[0])
    return [
        {
            "file_id": 10 * index,
            "batch_no": rng.choice(BATCHES),
            "received_at": at(days=index),
            "filename": rng.choice(["news", "_news", "a b+%20"]) + f"{index}.csv",
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _make_image_files(rng: random.Random) -> list[dict]:
    texts = [
        "ARSON",
        "THE BOTNET\n\n  OAF ",
        "OPEN\nFLAME",
        "OPEN FLOME",
        "BOTNOT",
        "C++ (LURE)",
    ]
    texts += ["BLAZE", "FERRY", "MEMO\nMARKET", "   ", "ARSANIST"]
    contents = [
        page(text, rng.choice([1, 3, 4]), rng.sample(range(5), 3), rng.choice([0, 9]))
        for text in texts * 2
    ]
    contents += [b"", b"<html>arson</html>", contents[0][:-1], contents[1][:40]]
    contents.append(encode_png(np.zeros((7, 5, 1), np.uint8)))
    names = [
        "cover.png",
        "Cover.png",
        "_under.PNG",
        ".hidden",
        "a b+[1]%20.jpg",
        "é:*?.png",
    ]
    names += ["n" * 200, "5~x.png", *[f"scan{index}.png" for index in range(14)]]
    return [
        {
            "image_id": image_id,
            "batch_no": rng.choice(BATCHES),
            "received_at": at(
                days=rng.choice([1, 10, 16, 22]), hours=rng.choice([0, 3, 6])
            ),
            "folder": rng.choice(["box-1", "box-1", "Box 2", "../up"]),
            "doc_type": rng.choice(["memo", "form", None]),
            "filename": "cover.png" if rng.random() < 0.3 else rng.choice(names),
            "imagebytes": contents[index % len(contents)],
        }
        for index, image_id in enumerate(rng.sample(range(1000), 2 * len(contents)))
    ]


def _make_taxonomy_files() -> list[dict]:
    versions = [
        (1, at(days=1), taxonomy_json(OLDER_TAXONOMY[:1])),
        (4, at(days=9), taxonomy_json(TAXONOMY)),
        (2, at(days=9), taxonomy_json(OLDER_TAXONOMY)),
        (3, at(days=2), taxonomy_json(TAXONOMY)[:90]),
        (9, at(days=20), taxonomy_json([{"category": "Empty", "keywords": [""]}])),
    ]
    return [
        dict(zip(("version_no", "valid_from", "content"), version))
        for version in versions
    ]


def _make_watch_terms() -> list[dict]:
    terms = [
        *[(None, "Fire"), ("", "Fire"), ("harbour", None), ("Ferry Market", "Fire")],
        *[
            ("ry mar", "Rude"),
            ("FERRY", "Rude"),
            ("ferry market", "Spam"),
            ("night ferry", "Fire"),
        ],
        *[
            ("aa", "Rude"),
            ("🔥", "Fire"),
            ("storm", "Fire"),
            ("storm", "Fire"),
            ("bridge ", "Spam"),
        ],
    ]
    return [
        {"term_id": 3 * index, "keyword": keyword, "category": category}
        for index, (keyword, category) in enumerate(terms)
    ]


def _make_reviews(rng: random.Random, articles: list[dict]) -> list[dict]:
    delays = [timedelta(hours=hours) for hours in (-1, 0, 5, 72, 400)]
    delays.append(timedelta(hours=72, microseconds=1))
    reviewed_articles = rng.choices(articles, k=260) + [articles[-70]] * 40
    reviewed_articles.append({"article_id": 99_999, "received_at": START})
    reviews = [
        {
            "review_id": review_id,
            "article_id": article["article_id"],
            "reviewer_id": rng.randrange(4),
            "reviewed_at": article["received_at"] + rng.choice(delays),
            "label": rng.choice(["Unknown", "Unknown", "Fire", "Rude", "Other", None]),
        }
        for review_id, article in zip(
            rng.sample(range(1000), len(reviewed_articles)), reviewed_articles
        )
    ]
    return reviews + reviews[:20]
