"""Generate a small test warehouse consisting mostly of edge cases.

All data is synthetic, including the people, phone numbers and addresses, and the
deliberately corrupted files, pages and manifests.
"""

import base64
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEMPLATE = (
    "<h1>가</h1><script>v='__BUILD_ID__';(s=>{return s})('__BAKED_CSV__')</script>"
)
HEADER = "period,segment,metric,value\n"

_START = datetime(2023, 1, 1)


def make_metric_csv(n_months, segment="a"):
    months = (f"{2024 + i // 12}-{i % 12 + 1:02}-01" for i in range(n_months))
    return HEADER + "".join(
        f"{month},{segment},visits,{100 + i}\n" for i, month in enumerate(months)
    )


def make_page(data, build_id="20260801-000000"):
    payload = base64.b64encode(
        data.encode() if isinstance(data, str) else data
    ).decode()
    return TEMPLATE.replace("__BAKED_CSV__", payload).replace("__BUILD_ID__", build_id)


def _generate_signups(rng):
    rows = [
        {
            "user_id": user_id,
            "signup_at": (
                _START + timedelta(hours=rng.randrange(24 * 1400))
                if user_id % 17
                else None
            ),
            "market_id": rng.choice([1, 1, 1, 2, 3, 99, None]),
            "channel": rng.choice(["organic", "ad", "AD", "", "UNKNOWN", None]),
            "platform": rng.choice(["web", "app", None]),
            "referrer_id": rng.choice([None, None, rng.randrange(-5, 140)]),
            "name": rng.choice(["홍길동", "Kim Example", None]),
            "phone": rng.choice(
                [None, "", "없음", "000-0000", *[f"010-0000-{user_id % 110:04}"] * 4]
            ),
            "email": rng.choice(
                [None, "", " - ", *[f" User{user_id % 90}@example.test"] * 2]
            ),
            "birth_date": rng.choice([None, date(1901, 1, 1), date(1990, 5, 5)]),
            "advertising_id": rng.choice(
                [None, "0000-0000", f"AB-{user_id // 2}", f"ab-{user_id // 2} "]
            ),
        }
        for user_id in range(-3, 120)
    ]
    signup_at = datetime(2025, 1, 31, 12)
    referral_chain = [
        {"user_id": 200 + i, "signup_at": signup_at, "referrer_id": 201 + i}
        for i in range(9)
    ]
    cycles = [
        {"user_id": user, "referrer_id": ref}
        for user, ref in [(300, 300), (301, 302), (302, 301), (303, 301)]
    ]
    contact_cases = [
        {
            "user_id": 400,
            "signup_at": datetime(2026, 8, 31, 23, 59, 59),
            "phone": "010 1111 2222",
        },
        {
            "user_id": 401,
            "signup_at": datetime(2026, 9, 1),
            "phone": "010.1111.2222",
            "email": "A@b.co ",
        },
        {"user_id": 402, "signup_at": datetime(2026, 6, 1), "email": "+d@e.fg"},
        {
            "user_id": 403,
            "signup_at": datetime(2026, 5, 31, 23),
            "email": "01011112222",
        },
        {
            "user_id": 2**63 - 1,
            "signup_at": datetime(2019, 2, 3),
            "phone": "010-１２３４-５６７８",
        },
    ]
    return rows + referral_chain + cycles + contact_cases


def _generate_orders(rng):
    segments = ["standard"] * 8 + [
        "Standard",
        "standard ",
        "",
        None,
        "UNKNOWN",
        "ALL",
        "OTHER",
        'a,"b"\r\n수선',
    ]
    notes = [
        None,
        "",
        " x ",
        "NULL",
        'say "hi"',
        "a,b",
        "a\r\nb",
        "\r",
        "c:\\",
        '\\"',
        "010-0000-0001",
        "a@b.co",
    ]
    amounts = [None, "0", "-5.25", "12.34", "100", "777.70"]
    rows = []

    def add_order(
        user_id, ordered_at, market_id=1, segment="standard", amount="1", delay_hours=0
    ):
        received_at = ordered_at + timedelta(hours=delay_hours)
        parsed_amount = amount and Decimal(amount)
        rows.append(
            (
                len(rows),
                user_id,
                market_id,
                segment,
                ordered_at,
                received_at,
                parsed_amount,
                rng.choice(notes),
            )
        )

    for _ in range(2500):
        ordered_at = _START + timedelta(hours=rng.randrange(24 * 1370))
        if (ordered_at.year, ordered_at.month) not in [(2024, 3), (2024, 4)]:
            user_id = rng.choice(
                [None, 7, 7, 7, *(rng.randrange(-3, 130) for _ in range(6))]
            )
            market_id = rng.choice([1, 1, 1, 1, 2, 3, 99, None])
            delay_hours = rng.choice([0, 0, 1, -1, 200, 1500])
            add_order(
                user_id,
                ordered_at,
                market_id,
                rng.choice(segments),
                rng.choice(amounts),
                delay_hours,
            )
    signup_day = datetime(2025, 1, 31)
    for user_id, day_offsets in [
        (200, [90, 180]),
        (201, [91]),
        (202, [0, 0]),
        (203, [-1, 5, 96]),
        (204, [-1]),
    ]:
        for day in day_offsets:
            add_order(user_id, signup_day + timedelta(days=day))
    for month in range(1, 13):
        add_order(
            205, datetime(2025, month, 1), market_id=5, segment="desk@example.test"
        )
        add_order(
            206,
            datetime(2025, month, 2),
            market_id=6,
            segment="big",
            amount="90101234567.01",
        )
    for day in range(1, 11):
        add_order(None, datetime(2026, 8, day), market_id=7)
        add_order(None, datetime(2026, 7 + (day > 1), day), market_id=8)
    add_order(207, datetime(2022, 10, 31, 23, 59, 59), amount="9999999999999999.99")
    add_order(208, datetime(2022, 8, 1), amount=None)
    add_order(None, datetime(2022, 6, 1))
    add_order(400, datetime(2026, 8, 31))
    rows += rng.sample(rows, 200) + [rows[5]] * 300
    rng.shuffle(rows)
    return rows


def _generate_passes(rng):
    rows = []
    for pass_id in range(150):
        starts_on = _START.date() + timedelta(days=rng.randrange(1370))
        duration_days = rng.choice([None, -1, 0, 30, 30, 200])
        ends_on = (
            None if duration_days is None else starts_on + timedelta(days=duration_days)
        )
        rows.append(
            (pass_id, rng.choice([7, rng.randrange(130)]), "basic", starts_on, ends_on)
        )
    return rows


def _files():
    korean_csv = "지표,값\r\n똠방,1\r\n"
    text_files = {
        "good": make_metric_csv(12),
        "long": make_metric_csv(30, "b"),
        "공백 100% [a]+(1)": make_metric_csv(3),
        "../outside": make_metric_csv(2),
        "utf8": korean_csv,
        "bom": "\ufeff" + korean_csv,
        "standard": "\ufeffa,b\n1,2\n",
        "two_boms": "\ufeff\ufeff" + make_metric_csv(2),
        "only_bom": "\ufeff",
        "zero_bytes": "",
        "line_feeds": "\n\r\n\n",
        "blank_first": " \u3000\t\na,b\n010-0000-0003\n",
        "header_only": HEADER,
        "padded": "\n\na\n1\n\n1\n \n\n",
        "carriage_returns": "a,b\r\r\n1\r2,\r\n\r",
        "quoted": '"period",segment,metric,value,\n2024-01-01,"x,""y""","a\r\n\r\nb","",\\\n\n"",,,,,,"z"\n""\n',
        "unclosed": HEADER + '2024-01-01,"a,visits,1\n',
        "stray_quote": HEADER + '2024-01-01,a"b"c,visits,1\n',
        "after_quote": HEADER + '2024-01-01,"a" ,visits,1\n',
        "reordered": "value,metric,segment,period\n7,visits,a,2024-01-01\n101.0,visits,a,2024-02-01\n"
        ",visits,a,2024-03-01\n5,visits,a,2025-06-15\n6,visits,a,2025-06-15\n,visits,a,2025-03-01\n",
        "respelled": ' "PERIOD" , Segment,metric,value\n2024-01-01,a,visits,100\n',
        "twice_named": "period,segment,metric,value,value\n2024-01-01,a,b,1,2\n",
        "bad_records": HEADER
        + "2024-02-30,a,b,1\n2024-1-01,a,b,1\n0000-01-01,a,b,1\n 2024-01-01,a,b,1\n"
        '2024-01-01,a,b,1.234\n2024-01-01,a,b,+1\n2024-01-01,a,b,"1\n"\n2024-01-01,a,b,１\n2024-01-01,a,b\n'
        "2024-01-01,a,b,1,2\n2024-01-01,,,-0.5\n0001-01-01,a,b,9999999999999999.99\n1582-10-10,a,b,007\n"
        "2024-01-01,a,b,12345678901234567\n",
        "people": "USER_ID,email_address,회원 ID\n1,user1@example.test,010-0000-0001\n2,,01000000002 010 0000 0002\n",
        "contacts": "a,b\nnone,02-000-0000\n홍길동@example.com,0.0101234567\na@b.co+d@e.fg,010-1111-2222\n"
        "𝒜𝒜𝒜𝒜𝒜𝒜𝒜@x.y,010-１２３４-５６７８\nuser@localhost,A@B.CO\n",
        "header_contact": "saved by a@b.co 010-1111-2222\n1\n",
        "ids": "번호,count\n"
        + "".join(f"{i},{i:03}\n" for i in [*range(-3, 12), 1, 500, 2**63 - 1, 2**63]),
        "deep": "a\n" + "1\n" * 5997 + "x@y.z\n" * 4,
        "long_word": "a\n" + "w" * 20_000 + " @\n",
    }
    binary_files = {
        "cp949": korean_csv.encode("cp949"),
        "cp949_unassigned": b"a,b\n\xc9\xa1,1\n",
        "cp949_cut": korean_csv.encode("cp949")[:3],
        "utf16": make_metric_csv(2).encode("utf-16"),
        "surrogate": b"a\n\xed\xa0\x80\xff\n",
    }
    contents = {
        **{name: text.encode() for name, text in text_files.items()},
        **binary_files,
    }
    return {f"data/{name}.csv": content for name, content in contents.items()}


def _generate_source_lists(rng, paths):
    def to_paths(*names):
        return [f"data/{name}.csv" for name in names]

    sources = {f"single/{i}.html": [path] for i, path in enumerate(paths)}
    sources |= {f"mixed/growth-{i}.html": rng.choices(paths, k=3) for i in range(25)}
    return sources | {
        "a/growth.html": to_paths(
            "good", "reordered", "good", "respelled", "공백 100% [a]+(1)"
        ),
        "a/Growth.html": to_paths("header_only", "good"),
        "a/no rows.html": to_paths("header_only", "header_only"),
        "a/faults.html": to_paths("zero_bytes", "utf16", "absent"),
        "b/faults.html": to_paths("good", "blank_first", "utf16"),
        "b/dropped.html": to_paths("good", "people", "people", "header_contact"),
        "b/deep.html": to_paths("standard", "deep", "contacts"),
        "b/twice.html": to_paths("utf8", "bom", "cp949", "padded"),
        "b/legacy.html": to_paths("good"),
        "b/lost.html": to_paths("good"),
        "b/same.html": to_paths("long"),
        "b/shuffled.html": to_paths("padded"),
        "b/new.html": to_paths("new"),
        "../../escape.html": to_paths("good"),
        "/" + "long" * 100: to_paths("good"),
        "no board": to_paths("ids", "unlisted"),
    }


def _pages():
    valid_page = make_page(make_metric_csv(3))
    min_length_csv = "a,b\n" + "1" * 23 + "\n"
    pages = {
        "a/growth.html": valid_page,
        "a/Growth.html": make_page(
            "\ufeff" + make_metric_csv(14).replace("\n", "\r\n", 1) + "\n\n"
        ),
        "a/no rows.html": valid_page + "__BAKED_CSV__ __BUILD_ID__",
        "a/faults.html": valid_page.replace("<script", "<SCRIPT"),
        "a/static.html": "<script></script>",
        "b/static.html": make_page(b"\xff" * 30),
        "b/faults.html": make_page("x" * 40),
        "b/dropped.html": make_page("Name,전화\nx\na@b.co,010-1111-2222\na@b.co"),
        "b/deep.html": TEMPLATE.replace("__BAKED_CSV__", "A" * 42),
        "b/twice.html": TEMPLATE.replace("__BAKED_CSV__", "QQ==" * 10) + valid_page,
        "b/legacy.html": make_page(min_length_csv[1:]),
        "b/lost.html": make_page(min_length_csv),
        "b/same.html": make_page(make_metric_csv(30, "b")),
        "b/shuffled.html": make_page("a\n\n1\n1\n \n" + "\n" * 20),
        "single/0.html": "",
        "single/1.html": make_page(
            HEADER + "".join(reversed(make_metric_csv(30, "b").splitlines(True)[1:]))
        ),
        "orphan.html": TEMPLATE.replace("__BAKED_CSV__", "A" * 41 + "==="),
    }
    build_ids = ["20260801-000000", "20260815-000000", None]
    return [
        (
            dataset,
            build_ids[0 if "single" in dataset else i % 3],
            html,
            datetime(2026, 8, 20 + i % 10),
        )
        for i, (dataset, html) in enumerate(pages.items())
    ]


def _generate_manifests(pages):
    def make_body(build_id, *entries):
        return json.dumps(
            {"build_id": build_id, "boards": entries}, indent=1, ensure_ascii=False
        )

    def make_entry(n_rows, **overrides):
        return {
            "out": "가.html",
            "rows": n_rows,
            "bytes": 10,
            "src": ["x", "y"],
            **overrides,
        }

    bodies = [
        make_body("20260101-000000", make_entry(100), make_entry(101)),
        make_body("20260102-000000", make_entry(50)),
        make_body("20260201-000000", make_entry(25)),
        make_body("20260201-000000", make_entry(24, src=[1, None, {}])),
        make_body("20260202-000000", make_entry(None, src="x")),
        make_body("20260301-000000", make_entry(2**63 - 1, bytes=1.0)),
        make_body(
            "z", make_entry("5", bytes=True), 7, None, [], {"out": 5}, {"rows": 1}
        ),
        make_body("", {"out": "bare"}),
        make_body("repeated key", make_entry(1)).replace(
            '"rows": 1', '"rows": 1, "rows": 2'
        ),
        make_body("repeated id", make_entry(1)).replace(
            '"build_id"', '"build_id": 5, "build_id"'
        ),
        make_body(5, make_entry(1)),
        make_body("cut", make_entry(1))[:-3],
        make_body("trailing", make_entry(1)) + " x",
        make_body("two", make_entry(1)) + "," + make_body("objects", make_entry(1)),
        make_body("closed early", make_entry(1)) + ",{}]",
        f"[{make_body('listed', make_entry(1))}]",
        make_body("single quotes", make_entry(1)).replace('"', "'"),
        '{"build_id": "not a list", "boards": {"out": "x"}}',
        "",
        "null",
    ]
    for i, (dataset, build_id, html, _) in enumerate(pages[:-2]):
        page_entry = {
            "out": dataset,
            "rows": [3, None, 3, 4][i % 4],
            "bytes": len(html.encode()) + (i == 6),
        }
        bodies += [
            make_body("20250101-000000", page_entry),
            make_body(build_id or "by hand", page_entry),
        ]
    return [(i, "a", datetime(2026, 8, 1), text) for i, text in enumerate(bodies)]


def _uploads(rng, files):
    def make_timestamp(hour):
        return datetime(2026, 9, 1) + timedelta(hours=hour)

    paths = list(files)[5:]
    contents = [*files.values(), None, None]
    rows = [
        (path, content, make_timestamp(rng.randrange(3)))
        for content in contents
        for path in rng.sample(paths, 1)
    ]
    rows += [
        ("data/new.csv", make_metric_csv(10).encode(), make_timestamp(5)),
        ("data/new.csv", make_metric_csv(11).encode(), make_timestamp(5)),
        ("data/new.csv", make_metric_csv(12).encode(), make_timestamp(4)),
        ("data/good.csv", make_metric_csv(13).encode(), make_timestamp(-9000)),
        ("data/long.csv", files["data/long.csv"], make_timestamp(1)),
        ("data/short.csv", make_metric_csv(9).encode(), make_timestamp(1)),
        ("data/absent.csv", None, make_timestamp(1)),
        ("data/utf8.csv", None, make_timestamp(1)),
    ]
    rows = [(upload_id, *row) for upload_id, row in enumerate(rows)]
    rows += rng.sample(rows, 15)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    files, pages = _files(), _pages()
    sources = _generate_source_lists(rng, list(files))
    templates = {
        "plain": TEMPLATE,
        "growth twice": TEMPLATE * 2 + r"$1 \1 __BUILD_ID__BAKED_CSV__",
        "legacy": "<script>__baked_csv__ __BUILD_ID__</script>",
        "contact": "<script>__BUILD_ID__\r\n010-1111-2222\na@b.co\na@b.co 010-1111-2222",
        "unused": "가",
    }
    template_by_dataset = {
        dataset: "plain" for dataset in sources if dataset != "no board"
    } | {
        "b/twice.html": "growth twice",
        "b/legacy.html": "legacy",
        "b/lost.html": "absent",
        "a/static.html": "contact",
        "b/static.html": "plain",
        "c/static.html": "absent",
    }
    return {
        "service_orders": _generate_orders(rng),
        "signups": _generate_signups(rng),
        "pass_periods": _generate_passes(rng),
        "markets": [
            (1, "north", "A", date(2020, 1, 1)),
            (2, "south", None, date(2020, 1, 1), date(2026, 7, 15)),
            (3, "east", "UNKNOWN"),
            *((market_id, "other", "A") for market_id in range(4, 9)),
        ],
        "boards": [
            (dataset, dataset.split("/")[0], -i, template)
            for i, (dataset, template) in enumerate(template_by_dataset.items())
        ],
        "board_sources": [
            (dataset, file_ord, path)
            for dataset, paths in sources.items()
            for file_ord, path in zip([-3, 5, 9, 70_000, 2**31 - 1], paths)
        ],
        "board_templates": list(templates.items()),
        "extract_files": [
            (path, content, datetime(2026, 8, 23 + i % 4))
            for i, (path, content) in enumerate(
                {**files, "data/orphan.csv": b"a"}.items()
            )
        ],
        "extract_uploads": _uploads(rng, files),
        "published_reports": pages,
        "build_manifests": _generate_manifests(pages),
    }
