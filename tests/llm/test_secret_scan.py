"""Test secret detection by pattern matching and data-flow analysis. All credentials are synthetic."""

import hashlib
import random
import re
import time

import pytest

from haulcast.llm import jobs
from tests.llm.corpora import create_documents_df

SECRET_TYPES = ["assign", "access", "hex"]
EXPECTED_LITERALS_BY_SOURCE = {
    'part = "k7#Vq9"\nother = part\ndb_pass = other + "!x2"': ["k7#Vq9", "!x2"],
    'a = "first!1"\na = load()\npassword = a': [],
    'a = "first!1"\na = "second!2"\npassword = a': ["second!2"],
    'const stem = "zq81Lm"; headers["Authorization"] = `Bearer ${stem}`;': [
        "zq81Lm",
        "Bearer ",
    ],
    "v = 'Tr0ub4dor&3'\nconnect(user='sam', pwd=v)": ["Tr0ub4dor&3"],
    'self.clientSecret: str = "ab\\"c d1"': ['ab\\"c d1'],
    'signingKey := "s3cr3t!!"': ["s3cr3t!!"],
    "$x = 'p@ss'; $cfg = ['passphrase' => $x . 'w0rd'];": ["p@ss", "w0rd"],
    '{"user": "sam", "private_key": "MIIE$x9"}': ["MIIE$x9"],
    "db:\n  host: example.org\n  credentials: hunter2!  # rotate": ["hunter2!"],
    "BASE=qwerty\nexport DB_PASS=${BASE}": ["qwerty"],
    '#define WIFI_PASS "c0rrect horse"': ["c0rrect horse"],
    "<user>sam</user><password>n0t~public</password>": ["n0t~public"],
    'conn = "Server=db;Pwd=Zx!9q2;"': ["Zx!9q2"],
    'key_text = """line 1\nLINE+2"""\nmasterKey = key_text': ["line 1\nLINE+2"],
    'password = os.environ["PASSWORD"]\nsecret = read_secret()\npwd = unknown_name': [],
    'password = "<your password>"\napi_key = "${API_KEY}"\nsecret = "changeme"': [],
    'password_file = "/etc/x1"\nmax_token = "4096"\ntokenizer = "bpe-32k"\nbypass = "On/1"': [],
    'password_error = "Your password is wrong."': [],
    "He kept one secret: nobody knew the way.": [],
}


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_type = [
        [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    findings = [
        (secret_type, *span)
        for secret_type, spans in zip(SECRET_TYPES, spans_by_type)
        for span in spans
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_reports_all_pattern_matches_with_code_point_offsets(spark, tmp_path):
    rng = random.Random(10)
    fragments = [
        "PassWord",
        "apiKey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        "AKIA",
    ]
    fragments += ["0123456789abcdef", "A1B2C3D4", "token="]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in jobs.secret_findings(spark, str(tmp_path)).collect():
        spans = find_pattern_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        matched_types = [secret_type for secret_type, _, _ in spans]
        assert row[1:4] == tuple(map(matched_types.count, SECRET_TYPES))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span[:1] not in "l"
        ] == formatted_spans
