"""Plain-Python statements of the feed and message rules, row by row.

Tests run these over small inputs and compare them with the Spark jobs; they
are deliberately naive and share no code with the library.
"""

import datetime
import json
import re

FIELDS = ("data", "published_at", "ttl", "coreid")
_TIME = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}Z")


def parse_object(text):
    """The dict a JSON object text parses to, else None."""
    if text is None:
        return None
    stripped = text.strip(" \t\n\r")
    if not (stripped.startswith("{") and stripped.endswith("}")):
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind(value):
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer" if -(2**63) <= value < 2**63 else "number"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    return "object" if isinstance(value, dict) else "array"


def compact(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def text_of(obj, field):
    if field not in obj or obj[field] is None:
        return None
    value = obj[field]
    return value if isinstance(value, str) else compact(value)


def normalize_time(raw):
    upper = raw.upper()
    if not _TIME.fullmatch(upper):
        return None
    y, mo, d, h, mi, s, frac = re.split("[-T:.Z]", upper)[:7]
    y, mo, d, h, mi, s = map(int, (y, mo, d, h, mi, s))
    if y < 1900:
        return None
    try:
        datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}.{frac.ljust(6, '0')}"


def coerce_ttl(value):
    k = kind(value)
    if k == "boolean":
        result = int(value)
    elif k == "integer":
        result = value
    elif k == "number":
        result = int(value)
    elif k == "string" and re.fullmatch(r"[+-]?[0-9]+", value):
        result = int(value)
    else:
        return None
    return result if -(2**63) <= result < 2**63 else None


def coreid_text(value):
    k = kind(value)
    if k == "string":
        return value
    if k in ("integer", "number"):
        return str(int(value))
    return compact(value)


def _ascii(text):
    return all(ord(c) < 128 for c in text)


def validate(event, body, ascii_only=True):
    """(reject_reason, message) of one non-empty feed row."""
    obj = parse_object(body)
    if obj is None:
        return "bad_json", None
    if any(obj.get(f) is None for f in FIELDS):
        return "missing_field", None
    if not isinstance(obj["data"], str):
        return "data_not_string", None
    coreid = coreid_text(obj["coreid"])
    if ascii_only and not (_ascii(event) and _ascii(obj["data"]) and _ascii(coreid)):
        return "non_ascii", None
    published = obj["published_at"]
    published = normalize_time(published) if isinstance(published, str) else None
    if published is None:
        return "bad_timestamp", None
    ttl = coerce_ttl(obj["ttl"])
    if ttl is None:
        return "bad_ttl", None
    return None, (coreid, published, obj["data"].replace(",", ""), event, ttl)


def decode_value(value):
    """Message fields of a topic value (bytes), or None when not an object."""
    if value is None:
        return None
    obj = parse_object(value.decode("utf-8", errors="replace"))
    if obj is None:
        return None
    ttl = obj.get("ttl")
    return {
        "coreid": text_of(obj, "coreid"),
        "published_at": text_of(obj, "published_at"),
        "data": text_of(obj, "data"),
        "event": text_of(obj, "event"),
        "ttl": ttl if kind(ttl) == "integer" else None,
    }


def words(text):
    return text.split(" ")


def sse_frames(text):
    """(event, body) frames of captured server-sent-event text, line by line."""
    lines, buf = [], ""
    i = 0
    while i < len(text):
        c = text[i]
        if c == "\r":
            lines.append(buf)
            buf = ""
            if i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        elif c == "\n":
            lines.append(buf)
            buf = ""
        else:
            buf += c
        i += 1
    frames, name, data = [], None, []
    for line in lines:
        if line == "":
            if data:
                frames.append((name if name is not None else "message", "\n".join(data)))
            name, data = None, []
            continue
        if line.startswith(":"):
            continue
        field, sep, value = line.partition(":")
        if sep and value.startswith(" "):
            value = value[1:]
        if field == "event":
            name = value
        elif field == "data":
            data.append(value)
    return frames
