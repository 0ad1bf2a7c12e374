"""Secrets in texts. All credentials here are made up for the test."""

import re
import time

from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.secrets import find_endpoints, find_secrets, mask, secret_spans, without_secrets

KEY = "AKIA" + "Q" * 16
BARE = "aZ9/" * 10


def kinds(text):
    return [kind for kind, _, _ in find_secrets(text)]


def test_clear_secrets_need_no_company():
    assert find_secrets('my API_KEY = "abcdefghijkl" ok') == [("assign", 3, 26)]
    assert kinds("secret: token: abcdefghijklmnop") == []  # the first name takes the second as its short value
    assert kinds(f"{KEY} and {'0af' * 6}") == ["access", "hex"]
    assert kinds("AKIA" + "Q" * 13 + " 0123456789abcde") == []


def test_weak_parts_count_only_together():
    assert kinds(f"see {BARE}") == kinds("password=abc123") == kinds("username=anna at db.example.org:5432") == []
    assert kinds(f"{KEY} then {BARE}") == ["access", "secret"]
    assert kinds("https://db.example.org user=anna password=abc123") == ["endpoint", "account", "secret"]
    assert kinds("user=anna" + " " * 300 + "password=abc123") == []


@given(st.lists(st.sampled_from(["secret=", "token: ", "AKIA", "QQQQQQQ", "0123456789", "abcdef", " ", "é", "user=", "\n", '"', BARE])))
def test_clear_secrets_are_those_of_the_plain_patterns(parts):
    text = "".join(parts)
    name = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    want = [("assign", *m.span()) for m in re.finditer(name, text, re.I | re.A) if len(m[2]) >= 12]
    want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    found = find_secrets(text)
    assert sorted(want) == sorted(span for span in found if span[0] in ("assign", "access", "hex"))
    assert "0123456789abcdef" not in mask(text, found)


def test_tables_keep_their_rows(documents):
    texts = [None, "", "plain", f"é {KEY}, {'0af' * 6}!", "x " * 50_000 + "token=" + "z" * 12]
    found = {row.doc_id: [tuple(span) for span in row.spans] for row in secret_spans(documents(texts)).collect()}
    assert found == {n: find_secrets(text or "") for n, text in enumerate(texts)}
    masked = {row.doc_id: row.text for row in without_secrets(documents(texts)).collect()}
    assert masked == {0: None, 1: "", 2: "plain", 3: "é [secret], [secret]!", 4: "x " * 50_000 + "[secret]"}
    assert secret_spans(documents([])).count() == without_secrets(documents([])).count() == 0


@given(st.lists(st.sampled_from(["a", "b1", ".", "-", "+", ":", "://", ":80", "9", "A", "_", " ", "..", ":123456", "é"]), max_size=12))
def test_endpoints_are_those_of_the_plain_pattern(parts):
    text = "".join(parts)
    plain = r"[a-z][a-z0-9+.-]*://[A-Za-z0-9_.-]+(?::[0-9]+)?|\b[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5}\b"
    assert find_endpoints(text) == [("endpoint", *match.span()) for match in re.finditer(plain, text)]


def test_time_grows_with_the_text_alone():
    for filler in ("x" * 10**6, "a-" * 500_000, "1." * 500_000):
        start = time.process_time()
        found = find_secrets(f"{KEY} password=abc123 db.example.org:80 {filler} {filler}:80")
        assert [kind for kind, _, _ in found[:3]] == ["access", "secret", "endpoint"] and time.process_time() - start < 5
