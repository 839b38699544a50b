"""Small edge-case tables. All names, addresses, card numbers and corrupted text are synthetic test data."""

import json
from datetime import datetime

from quayside.schemas import TABLES


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def header(dataset: str) -> str:
    """Return the CSV header line for a dataset's declared schema."""
    return ",".join(TABLES[dataset].names)


def make_delivered_files(*files: tuple[str, str], first_id: int = 1) -> list[dict]:
    """Build delivered-file rows from ``(dataset, text)`` pairs, with two files per arrival date."""
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "file_name": f"{dataset}-{file_id}",
            "arrived_at": datetime(2022, 2, 1 + file_id // 2),
            "file_text": text,
        }
        for file_id, (dataset, text) in enumerate(files, first_id)
    ]


DATES = [
    *[
        "March 5, 2019",
        " march 05, 2019 ",
        "MAY 31, 2021",
        "February 29, 2020",
        "February 29, 2021",
    ],
    *[
        "Oct 3, 2019",
        "2020-06-15",
        "March 5, 19",
        "March 5, 12019",
        "March  5, 2019",
        "March 005, 2019",
    ],
    *[
        "March 5, 2019\n",
        "\tMarch 5, 2019",
        "March 0, 2019",
        "March 5, 0000",
        "null",
        " null",
        "",
        "  ",
        None,
    ],
]
LARGE_CAST = [f"Extra {number:03}" for number in range(300)]

TITLES = [
    *(
        {"show_id": f"d{n}", "country": "India", "date_added": text}
        for n, text in enumerate(DATES)
    ),
    *_make_rows(
        "show_id show_type title director cast_members country date_added listed_in",
        (
            "s1",
            "Movie",
            "One",
            "Ann, Bo",
            "Ann, Cy,, Cy , Dé",
            "France, Spain",
            "May 1, 2020",
            "Drama, Crime",
        ),
        (
            "s1",
            "Movie",
            "One",
            "Ann, Bo",
            "Ann, Cy,, Cy , Dé",
            "France, Spain",
            "May 1, 2020",
            "Drama, Crime",
        ),
        (
            "s1",
            "TV Show",
            "One again",
            "Bo",
            "Eve",
            "France",
            "May 2, 2020",
            "Drama,Drama",
        ),
        ("s2", "Movie", "Two", "Ann", "Cy, Ann", "France,", "June 1, 2020", ", Drama"),
        (
            "s3",
            "movie",
            "Three 🎬",
            "Bo",
            "Eve, Dé, Cy",
            "france",
            "June 1, 2020",
            "null",
        ),
        ("s4", "TV Show ", "null", "null", "Solo", " France", None, ""),
        ("null", "Movie", "No id", "Ann", "Dé, Eve", "Peru", "June 9, 2020", "Drama"),
        (None, "null", None, None, "null", "null", "June 9, 2020", None),
        ("s5", "country", "Ｚ", "", " , ", "India", "March 5, 2019", "Kids"),
        ("s5", "a.b`c", "😀", "Ann", "null, Ann", "India", "March 5, 2019", "Kids"),
        (
            "s6",
            "Movie",
            "Crowd",
            ", ".join(LARGE_CAST[:40]),
            ", ".join(LARGE_CAST[:200]),
            None,
            None,
            None,
        ),
        (
            "s7",
            "Movie",
            "Crowd II",
            ", ".join(LARGE_CAST[5:45]),
            ", ".join(["Ann", *LARGE_CAST[150:]]),
            None,
            None,
            None,
        ),
        ("s8", "", "Duo", None, "Extra 160, Extra 010", None, None, None),
    ),
    {},
]

TEXTS = [
    *[
        "Great <br/>tea, GREAT price!",
        " leading space",
        "trailing space ",
        "",
        " ",
        "   ",
        "123",
        "1 2",
        None,
    ],
    *[
        "x < y or z > w",
        "a<b\nc>d it's don't",
        "under_score [ok] back\\slash ^ `",
        "café\tnaïve\nİstanbul",
    ],
    *["the and of", "unclosed < tag", "tea " * 3000],
]
TIMES = [
    "1546321723",
    "1625097599",
    "1625097600",
    "0",
    "9999999999",
    "1546321723000",
    "-5",
    "15\n",
    "",
    None,
]

REVIEWS = [
    *(
        {
            "review_id": 2**33 + n,
            "product_id": ["A", "a", None][n % 3],
            "user_id": ["u1", "u2", "u3", "", None][n % 5],
            "score": [5, 4, 3, 2, 1, 0, 47, None][n % 8],
            "review_time": TIMES[n % len(TIMES)],
            "review_text": text,
        }
        for n, text in enumerate(TEXTS * 2)
    ),
    *_make_rows(
        "review_id product_id user_id review_time review_text helpfulness_numerator helpfulness_denominator score",
        (9, "P4", "u1", "10", "copied tea", "1", "2", 5),
        (8, "P3", "u1", "10", "copied tea", "3", "2", 4),
        (7, "P3", "u1", "10", "copied tea", "x", "2", 4),
        (6, None, "u1", "10", "copied tea", "0", "0", None),
        (5, "P3", "u4", "11", "chain", "1", "1234567890", 1),
        (4, "P2", "u4", "11", "chain", " 1", "4", 2),
        (3, "P2", "u5", "12", "chain", "999999999", "999999999", 2),
        (2, "P1", "u5", "12", "chain", "0", "0", 2),
        (10, "Q1", None, "12", "chain", None, None, 2),
        (11, "Q2", None, "12", "chain", "+1", "2", 2),
        (12, "R1", "ab", None, "c", None, None, 3),
        (13, "R2", "ab", "c", None, None, None, 3),
        (14, "R3", "a", "b", "c", None, None, 3),
    ),
]

CARDHOLDERS = _make_rows(
    "cust_id age customer_segment",
    *[("c1", "30", "Gold")] * 2,
    ("c1", "30", "gold"),
    ("c2", "unknown", None),
    ("c3", None, "Gold"),
    ("c4", "50", "Gold"),
    (None, "41", "Gold"),
)
CARDS = _make_rows(
    "card_number card_family credit_limit cust_id",
    *[("1111", "Plus", "100", "c1")] * 2,
    ("1111", "Plus", "90", "c2"),
    ("2222", None, "2,500", "c1"),
    ("3333", "Plus", "0", " c1"),
    ("4444", "Plus", "5", None),
    ("5555", "Plus", "none", "c4"),
    (None, "Plus", "1", "c3"),
    ("11-11", "Plus", "1", "C4"),
)
CARD_TRANSACTIONS = _make_rows(
    "transaction_id transaction_time credit_card_id transaction_value transaction_segment",
    *[("t1", "2021-03-05 14:07:09", "1111", "60.5", "FUEL")] * 2,
    ("t1", "2021-03-05 14:07:09", "1111", "60.50", "FUEL"),
    ("t2", "2021-03-14 02:30:00", "1111", "-1", None),
    ("t3", "2021-04-01 00:00:00", "1111", "100.00", "fuel"),
    ("t4", "2021-02-30 10:00:00", "2222", "n/a", "FUEL"),
    ("t5", "2021-03-05 24:00:00", "3333", "12", "FUEL"),
    ("t6", "2021-3-5 14:07:09", "3333", "12,50", "FUEL"),
    ("t7", "2021-12-31 23:59:59", "3333", "999999999999.99", "FUEL"),
    ("t8", "2021-12-31 23:59:60", "9999", "1.234", "HOME"),
    ("t9", "2021-03-05 14:07:09", None, "7\n", "HOME"),
    ("t10", "2021-03-05 14:07:09\n", "4444", "7", "HOME"),
    *[(None, "2021-03-05 14:07:09", "4444", "7", "HOME")] * 2,
    (None, None, "1111", None, None),
    ("t11", None, "1111 ", None, None),
    ("t12", None, "22-22", None, None),
    (None, None, None, None, None),
)
FRAUD_FLAGS = _make_rows(
    "transaction_id fraud_flag",
    *[
        ("t1", "1"),
        ("t1", "1"),
        ("t1", "0"),
        ("t2", None),
        ("t3", ""),
        ("t4", "1"),
        ("t7", "1"),
    ],
    *[("t9", "1"), ("T1", "1"), (None, "1")],
)

PERSON_LAUREATE = {
    "firstname": "Ada ",
    "id": "1",
    "motivation": "for work",
    "share": "2",
    "surname": "",
}
ORGANIZATION_LAUREATE = {
    "firstname": "Relief Fund",
    "id": "2",
    "motivation": None,
    "share": "2",
    "surname": None,
}
PRIZES = _make_rows(
    "category prize_year overall_motivation laureates",
    (
        "optics",
        1990.0,
        None,
        [PERSON_LAUREATE, ORGANIZATION_LAUREATE, PERSON_LAUREATE, None, {}],
    ),
    ("optics", 1990.0, None, [ORGANIZATION_LAUREATE]),
    ("optics", 1990.0, "", []),
    ("Optics", 1990.0, None, [PERSON_LAUREATE]),
    (None, None, None, [ORGANIZATION_LAUREATE]),
    (None, None, None, None),
    ("peace", None, "for all", None),
)


def _make_question(name: str, *answers: tuple | None) -> dict:
    answer_structs = [
        answer and dict(zip(["answer_start", "text"], answer)) for answer in answers
    ]
    return {"id": name, "question": f"{name}?", "answers": answer_structs}


QUESTIONS = [
    _make_question(
        "repeats",
        (2, "cat"),
        None,
        (2, "cat"),
        None,
        (None, "cat"),
        (None, "cat"),
        (6, "sat"),
    ),
    _make_question(
        "offsets",
        (0, "cat"),
        (-3, "sat"),
        (2**40, "cat"),
        (2**63 - 1, "cat"),
        (2, "Cat"),
        (2, ""),
    ),
    _make_question("first has no text", (2, None), (None, None), (2, "cat")),
    _make_question("first is null", None, (0, "😀")),
    _make_question("unanswered"),
    {"id": None, "question": None, "answers": None},
    None,
]
QA_ARTICLES = [
    *[
        {
            "title": "Cats",
            "paragraphs": [
                {"context": "😀 cat sat", "qas": QUESTIONS},
                None,
                {"qas": []},
                {},
            ],
        }
    ]
    * 2,
    {
        "title": None,
        "paragraphs": [
            {"context": None, "qas": [_make_question("no context", (0, 'a\n"b"'))]}
        ],
    },
    {
        "title": "Left empty",
        "paragraphs": [{"context": "x", "qas": [_make_question("unanswered")]}],
    },
    {"title": "Empty", "paragraphs": []},
    {},
]

LONG_INGREDIENT_LIST = [f"spice {number:03}" for number in range(200)]
RECIPES = [
    {
        "recipe_id": recipe_id,
        "recipe_name": f"Dish {recipe_id}" if parts else None,
        "ingredient_parts": parts,
    }
    for recipe_id, parts in enumerate(
        [
            *[
                ["apple", "apple", "Crème"],
                ["Apple ", "CRÈME", "salt"],
                [None, "apple", " crème"],
                ["pineapple"],
            ],
            *[
                ["apples", None],
                ["", " "],
                [None],
                [],
                None,
                LONG_INGREDIENT_LIST[:150],
                LONG_INGREDIENT_LIST[:150],
                LONG_INGREDIENT_LIST[60:],
                LONG_INGREDIENT_LIST[:3],
            ],
        ]
    )
]

PROFILE_JSON = [
    '{"name": " Al\\u00e9x\\n", "age": 25, "address": {"zone": 1, "city": "Oslo"}, "interests": ["a", "b"]}',
    '{"name": {"z": [1, 2], "a": null}, "age": "031", "address": "withheld", "interests": []}',
    '{"name": true, "age": 31.5, "address": {"city": {"old": "x"}}, "interests": [null, "b"]}',
    '{"name": "null", "age": null, "interests": "chess", "address": [{"city": "Rome"}]}',
    '{"Name": "Cased", "age": 1000, "address": "{\\"city\\": \\"Nested\\"}", "interests": [{"k": 1}]}',
    ' \n{"interests": {"0": "x"}, "age": 7, "address": null} ',
    *["{}", "[]", '[{"name": "Listed"}]', '"text"', "25", "null", "", None],
    *[
        '{"name": "Cut", "age": 4',
        '{"name": "Tail"} x',
        '{"name": "Two"}, {}',
        "{'name': 'Quotes'}",
    ],
]
PROFILE_MESSAGES = [
    *(
        {"message_id": 100 + n, "user_id": f"u{n + 3}", "json_data": text}
        for n, text in enumerate(PROFILE_JSON)
    ),
    *_make_rows(
        "message_id user_id sent_at json_data user_info number_lists",
        *[
            (
                3,
                "u1",
                datetime(2021, 3, 14, 2, 30),
                '{"age": 40}',
                [("email", "a@x.example")],
                [[3], []],
            )
        ]
        * 2,
        (
            2,
            "u1",
            datetime(2021, 3, 14, 2, 30),
            '{"age": 50}',
            [("b", None), ("B", "1"), ("é", "2")],
            [[2, None]],
        ),
        (9, "u1", None, '{"age": 60}', [], []),
        (
            4,
            "u2",
            datetime(2021, 1, 1),
            '{"age": 20}',
            [("email", "b@x.example")],
            [[1], None],
        ),
        (5, "u2", datetime(2021, 1, 2), '{"age": ', [("Email", "c@x.example")], None),
        (6, None, datetime(2021, 1, 2), '{"age": 70}', None, [[6]]),
    ),
]

CSV_FILES = make_delivered_files(
    (
        "titles",
        f'\n\r\n{header("titles").title()}\r\n'
        's1,Movie,"A ""quoted"", title\r\n\r\non lines",null,"",United States," February 1, 2021",+2021,,,Crime,x\\\r\n'
        '\r\ns2,Movie, padded ,"null",,India,"March 1, 2021",2021.0,,,crime,"\\"""\r\n'
        's2,TV Show,Später 🎬,,,null,"March 2, 2021",99999999999,,,Thrillers,d,surplus,"more,"\r\n'
        "s9\r\n \r\n,,,,,,,,,,,\r\n#1,Movie",
    ),
    (
        "titles",
        'title,"SHOW_ID",Audio_Language,Odd.Name,\nReordered,s1,Hindi,x,y\nNo id,null\n"\n",s10\n',
    ),
    (
        "titles",
        header("titles").replace("director,", "")
        + '\ns9,Movie,Shifted,Cast,Peru,"May 1, 2020",2021\n',
    ),
    ("titles", header("titles") + "\n"),
    ("titles", ""),
    ("titles", "\n\r\n"),
    ("titles", header("titles") + '\ns11,Movie,"' + 'long "" text,\n' * 20_000 + '"\n'),
    (
        "reviews",
        f'{header("reviews")}\n1,P,U,null,0,0,5,1,s,"Good <b>tea</b>, good\nprice"\n1,P,U,n,0,0,-7,1,s, tea\n'
        "x2,P,U,n,0,0,4.0,1,s,\n9223372036854775808,,,,,,2147483648,,,42\n+3,P\n,P,U,n,0,0,,1,s,the,more\n",
    ),
    ("reviews", "4,P,U,n,0,0,5,1,s,no header\n5,P,U,n,0,0,5,1,s,lost\n"),
    (
        "cardholders",
        f'{header("cardholders")}\nc1,30,Gold\nc1,30,Gold\nc2\n,1,\nc3,1,"a,b"\nc4,1,a,\n',
    ),
    (
        "cards",
        f'{header("cards").upper()}\r\n1111,Plus,"2,500",c1\r\n2222,,,c2,"x""",y\r\n,Plus,1,c1\r\n',
    ),
    (
        "card_transactions",
        f"{header('card_transactions')}\nt1,2022-01-05 10:00:00,1111,5,FUEL\nt2,2022-02-30 10:00:00,2222\n"
        "t3,,,,\n,2021-12-31 23:59:59,1111,1,null\n",
    ),
    (
        "fraud_flags",
        f"{header('fraud_flags')}\nt1,1\nt1,0\nt1,\nt2,null,extra\nt3,1\n,1\nt4\n",
    ),
    ("fraud_flags", "transaction_id, fraud_flag,,transaction_id\nt1,1\n"),
    ("card_transactions", "t9,2022-01-05 10:00:00,1111,5,FUEL\n"),
    ("weather", "day,rain\n1,2\n"),
    ("weather", ""),
)
CSV_FILES += [
    {**CSV_FILES[11], "file_id": 30, "arrived_at": datetime(2022, 3, 1)},
    {
        **CSV_FILES[11],
        "file_id": 31,
        "arrived_at": datetime(2022, 3, 2),
        "file_text": "",
    },
    {
        **CSV_FILES[11],
        "file_id": 32,
        "arrived_at": datetime(2022, 3, 2),
        "file_name": "same text, new name",
    },
    *make_delivered_files(
        ("fraud_flags", f'{header("fraud_flags")}\n"t2","1,"' + "," * 30_000),
        first_id=33,
    ),
]

MISTYPED_PRIZES = [
    {
        "category": 7,
        "prize_year": "1990",
        "laureates": [{"id": 1, "share": 0.5, "surname": True}, 3, "x", [], None],
    },
    {
        "category": ["a"],
        "prize_year": 1990.5,
        "overall_motivation": {"a": 1},
        "laureates": {"id": "1"},
    },
    {
        "Category": "cased",
        "prize_year": True,
        "laureates": "none",
        "purse": 1,
        "tags": [],
        "grid": [[1], []],
    },
    {
        "purse": 2.5,
        "big": 2**63,
        "small": -(2**63),
        "withdrawn": False,
        "nothing": None,
        "deep": {"a": {}},
    },
]
MISTYPED_ARTICLE = {
    "title": 12,
    "paragraphs": [
        {
            "context": False,
            "qas": [_make_question("q", ("2", 5), (2.5, "x"), (2**63, "y")), 1],
        },
        "p",
    ],
}
INVALID_JSON_SUFFIXES = [
    "",
    ', {"cat',
    ", null]",
    ", 1]",
    ', ""]',
    ", []]",
    "] x",
    "]]",
]
JSON_FILES = make_delivered_files(
    ("prizes", json.dumps(PRIZES, indent=2)),
    ("prizes", json.dumps(MISTYPED_PRIZES)),
    (
        "prizes",
        '\r\n {"category": "caf\\u00e9 \\ud83d\\ude00", "prize_year": 1e3, "laureates": [{}]}\n',
    ),
    (
        "prizes",
        '{"category": "twice", "category": "twice", "laureates": [{"id": "5"}]}',
    ),
    *(
        ("prizes", text)
        for text in [
            "[]",
            "{}",
            "",
            " \t\r\n",
            "\f",
            "null",
            "7",
            '"text"',
            "<html>Error</html>",
        ]
    ),
    *(("prizes", '[{"lost": "a"}' + suffix) for suffix in INVALID_JSON_SUFFIXES),
    ("prizes", '{"lost": "a"}\n{"lost": "b"}'),
    ("qa_articles", json.dumps(QA_ARTICLES, indent=1)),
    ("qa_articles", json.dumps(MISTYPED_ARTICLE)),
)

EDGE_CASE_TABLES = {
    "titles": TITLES,
    "reviews": REVIEWS,
    "cardholders": CARDHOLDERS,
    "cards": CARDS,
    "card_transactions": CARD_TRANSACTIONS,
    "fraud_flags": FRAUD_FLAGS,
    "prizes": PRIZES,
    "qa_articles": QA_ARTICLES,
    "recipes": RECIPES,
    "profile_messages": PROFILE_MESSAGES,
    "csv_files": CSV_FILES,
    "json_files": JSON_FILES,
}
