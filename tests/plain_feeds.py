"""A plain-Python reading of feed snapshots, used to check the Spark jobs.

It follows the same rules with the standard library's XML parser, one body
at a time, so it is only fit for small test tables.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime

ATOM = "{http://www.w3.org/2005/Atom}"


def _strip(text):
    if text is None:
        return None
    return re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)


def _rfc822(text):
    if text is None:
        return None
    try:
        dt = parsedate_to_datetime(text.strip())
    except (TypeError, ValueError, IndexError):
        return None
    if dt is None or dt.tzinfo is None:
        return None
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def _iso(text):
    if text is None:
        return None
    try:
        dt = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def classify(body):
    """('rss'|'atom', root) or (reason, None)."""
    if body is None or body.strip() == "":
        return "empty", None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return "malformed", None
    name = _local(root.tag)
    if name == "rss":
        return "rss", root
    if name == "feed":
        return "atom", root
    return "not_a_feed", None


def items(feed_url, fetched_at, body):
    kind, root = classify(body)
    out = []
    if kind == "rss":
        channel = root.find("channel")
        for pos, it in enumerate(channel.findall("item") if channel is not None else []):
            def text(tag):
                e = it.find(tag)
                return None if e is None else _strip(e.text or "")
            cat = it.find("category")
            out.append((feed_url, fetched_at, pos, text("title"), text("link"), text("description"),
                        None if cat is None else _strip(cat.text or ""), None, _rfc822(text("pubDate")), None))
    elif kind == "atom":
        for pos, e in enumerate(root.findall(f"{ATOM}entry")):
            def text(tag):
                x = e.find(f"{ATOM}{tag}")
                return None if x is None else _strip(x.text or "")
            link = e.find(f"{ATOM}link")
            author = e.find(f"{ATOM}author/{ATOM}name")
            content = text("content")
            out.append((feed_url, fetched_at, pos, text("title"), None if link is None else _strip(link.get("href")),
                        content if content is not None else text("summary"), None,
                        None if author is None else _strip(author.text or ""), _iso(text("published")), _iso(text("updated"))))
    return kind, out


UA_LABELS = {"model": "Модель", "year": "Рік випуску", "engine_cubic_cm": "Об'єм двигуна", "price": "Ціна", "race_km": "Пробіг"}
PL_LABELS = {"model": "Model", "year": "Rok produkcji", "price": "Cena", "race_km": "Przebieg"}


def attributes(message, labels):
    """First value of each labelled fragment, split at commas and first colons."""
    found = {}
    if message is None:
        return {k: None for k in labels}
    for fragment in message.split(","):
        if ":" not in fragment:
            continue
        k, v = fragment.split(":", 1)
        k, v = k.strip(" "), v.strip(" ")
        for field, label in labels.items():
            if k == label and field not in found:
                found[field] = v
    return {f: (found.get(f) or None) for f in labels}


def first_number(text):
    if text is None:
        return None
    m = re.search(r"[+-]?[0-9]+", text.replace(" ", ""))
    return float(m.group(0)) if m else None


def normalize(item, market):
    """Typed listing fields of one item row (a dict), or None when its link is blank."""
    link = _strip(item["link"])
    if not link:
        return None
    a = attributes(item["message"], UA_LABELS if market == "ua" else PL_LABELS)
    year, km = first_number(a["year"]), first_number(a["race_km"])
    engine = first_number(a.get("engine_cubic_cm")) if market == "ua" else None
    price = first_number(a["price"])
    if market == "ua":
        tags = ["parse_failure"] if price is None or (km is None and engine is None) else []
        usd, zl = price, None
    else:
        tags = (["parse_failure"] if price is None or km is None else []) + (["mileage_parsed"] if km is not None else [])
        usd, zl = None, price
    return dict(link=link, model=a["model"], year=year, race_km=km, engine_cubic_cm=engine, price_usd=usd, price_zl=zl, tags=tags)
