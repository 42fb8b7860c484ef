"""Pure-Python reference implementations of the per-file and per-page rules, used to verify the Spark code."""

import base64
import hashlib
import re

from boardpress.functions.pii import HEADER_TOKENS

RULES = {
    "phone": re.compile(r"01[016789][- ]?\d{3,4}[- ]?\d{4}"),
    "email": re.compile(r"[\w.+-]+@[\w-]+\.[\w.]+"),
}


def find_matches(rule, text):
    if rule == "email":
        return [
            match
            for word in text.split()
            if "@" in word
            for match in RULES[rule].findall(word)
        ]
    return RULES[rule].findall(text)


def find_header_tokens(header):
    return [token for token in HEADER_TOKENS if token in header.lower()]


def find_matching_lines(lines):
    """Map each rule that matches to its matching line numbers, excluding the header."""
    matches = {
        rule: [i for i, line in enumerate(lines) if i and find_matches(rule, line)]
        for rule in RULES
    }
    return {
        rule: line_numbers for rule, line_numbers in matches.items() if line_numbers
    }


def count_findings(lines):
    return len(find_header_tokens(lines[0])) + len(find_matching_lines(lines))


def detect_encoding(content):
    if content.decode("utf-8", "ignore").encode() == content:
        return "utf8_bom" if content.startswith(b"\xef\xbb\xbf") else "utf8"
    return None if "\ufffd" in content.decode("cp949", "replace") else "cp949"


def decode_lines(content):
    """Return a file's lines, or an empty list if it is missing or undecodable."""
    if content is None or not detect_encoding(content):
        return []
    text = content.decode(
        {"utf8_bom": "utf-8-sig"}.get(
            detect_encoding(content), detect_encoding(content)
        )
    )
    lines = re.split("\r?\n", text)
    non_empty_indices = [i for i, line in enumerate(lines) if line]
    return (
        lines[non_empty_indices[0] : non_empty_indices[-1] + 1]
        if non_empty_indices
        else [""]
    )


def detect_file_error(content):
    if content is None:
        return "missing"
    if not detect_encoding(content):
        return "undecodable"
    return None if decode_lines(content)[0].strip() else "empty"


def parse(content):
    """Parse CSV with a state machine into ``(records, n_empty_lines, n_continued_lines)``, or None if invalid."""
    if detect_file_error(content):
        return None
    records = []
    fields = [""]
    state = "new record"
    n_empty = 0
    n_continued = 0
    for char in "\n".join(decode_lines(content)) + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.replace('"', "")
            n_continued += char == "\n"
        elif char == "\n" and state == "new record":
            n_empty += 1
        elif char == "\n":
            records.append(fields)
            fields, state = [""], "new record"
        elif char == ",":
            fields.append("")
            state = "new field"
        elif char == '"' and state != "bare":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "bare"
    return None if state == "quoted" else (records, n_empty, n_continued)


def parse_records(content):
    return (parse(content) or [[]])[0]


def encode_payload(merged_lines):
    return base64.b64encode(
        "".join(line + "\n" for line in merged_lines).encode()
    ).decode()


def extract_payload(html):
    return next(iter(re.findall(r"\}\)\('([A-Za-z0-9+/=]{40,})'\)", html)), None)


def decode_page_text(html):
    payload = extract_payload(html)
    if not payload or len(payload) % 4 or not re.fullmatch("[^=]+={0,2}", payload):
        return None
    data = base64.b64decode(payload)
    return data.decode() if detect_encoding(data) in ("utf8", "utf8_bom") else None


def decode_page_lines(html):
    text = decode_page_text(html)
    return [] if text is None else text.removesuffix("\n").split("\n")


def audit_page(html, is_static):
    if html is None:
        return ["missing_report"]
    text = decode_page_text(html)
    checks = {
        "data_marker_left": "__BAKED_CSV__" in html,
        "id_marker_left": "__BUILD_ID__" in html,
        "no_script": "<script" not in html,
        "payload_missing": not extract_payload(html) and not is_static,
        "payload_undecodable": extract_payload(html) and text is None,
        "payload_too_short": text is not None and text.count("\n") < 2,
    }
    return [code for code, has_failed in checks.items() if has_failed]


def _as_bytes(content):
    return content.encode() if isinstance(content, str) else content


def size(content):
    return None if content is None else len(_as_bytes(content))


def sha256_hex(content):
    return None if content is None else hashlib.sha256(_as_bytes(content)).hexdigest()
