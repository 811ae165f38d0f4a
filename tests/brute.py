"""Plain-Python versions of the catalog rules, written directly from their definitions.

They process a handful of rows at a time with ``re``, ``json`` and ``csv`` and
serve as an independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re

W = r"[^\W]"  # a word character: letter, digit or underscore (Unicode)


def whole(terms, flags=re.IGNORECASE, flexible=False):
    alts = []
    for t in terms:
        if flexible:
            alts.append(r"\s+".join(re.escape(p) for p in t.split(" ") if p))
        else:
            alts.append(re.escape(t))
    return re.compile(rf"(?<!{W})(?:{'|'.join(alts)})(?!{W})", flags)


def rows(df):
    """The rows of a DataFrame as plain dictionaries."""
    return [r.asDict(recursive=True) for r in df.collect()]


def strip(s):
    return None if s is None else s.strip()


CATEGORY_RULES = [
    ("Beef Chuck", ["beef chuck", "chuck beef", "shoulder clod", "flat iron", "chuck roll"]),
    ("Beef Loin", ["beef loin", "tenderloin", "filet mignon", "strip loin", "porterhouse", "t-bone"]),
    ("Beef Rib", ["beef rib", "ribeye", "prime rib", "rib roast", "rib steak", "tomahawk"]),
    ("Pork", ["pork", "ham", "bacon", "loin", "tenderloin", "shoulder", "boston butt", "spare ribs",
              "spareribs", "belly"]),
    ("Chicken", ["chicken", "broiler", "fryer", "roaster", "breast", "thigh", "leg", "wing", "drumstick"]),
    ("Lamb", ["lamb", "mutton", "rack", "loin", "leg", "shank", "shoulder"]),
]


def categorize(category, desc):
    if category is not None:
        return category
    best = "Uncategorized"
    if desc is not None:
        for name, kws in CATEGORY_RULES:
            if whole(kws, flexible=True).search(desc):
                best = name
    return best


GRADES = [("prime", "Prime"), ("choice", "Choice"), ("select", "Select"), ("utility", "Utility"),
          ("wagyu", "Wagyu"), ("creekstone angus", "Creekstone Angus"), ("angus", "Angus"),
          ("certified angus", "Certified Angus"), ("no grade", "No Grade")]


def grade(desc):
    if desc is None:
        return None
    for w, v in GRADES:
        if whole([w]).search(desc):
            return v
    return None


SIZE = re.compile(rf"([0-9]+(?:\.[0-9]+)?)\s*(#|(?:oz|lb|kg|g)(?!{W}))", re.IGNORECASE)
SIZE_LOWER = re.compile(rf"([0-9]+(?:\.[0-9]+)?)\s*(#|(?:oz|lb|kg|g)(?!{W}))")


def size(desc, pattern=SIZE):
    if desc is None:
        return None, None
    m = pattern.search(desc)
    if not m:
        return None, None
    return float(m.group(1)), m.group(2).lower()


BONE = re.compile(rf"(?<!{W})bone.?in(?!{W})", re.DOTALL)


def bone_in(desc):
    return desc is not None and BONE.search(desc.lower()) is not None


def brand(desc):
    if desc is None:
        return None
    low = desc.lower()
    for kw in ["certified", "angus", "creekstone", "wagyu"]:
        if kw in low:
            m = re.search(rf"{W}*{kw}{W}*(?:\s+{W}+)*", desc, re.IGNORECASE)
            return m.group(0) if m else None
    return None


# ---- taxonomy --------------------------------------------------------------------
def split_syn(cell):
    return [] if cell is None else [p.strip() for p in cell.split(",")]


def cut_taxonomy(tax_rows):
    """tax_rows: iterable of dicts -> {primal: [(cut, ord, synonyms)]} in order, plus primal order."""
    cuts, primal_ord = {}, {}
    for r in sorted(tax_rows, key=lambda r: (r["sheet_ord"], r["row"])):
        if not r["sheet"].startswith("Beef") or r["name"] is None:
            continue
        p = r["sheet"][5:] if r["sheet"].startswith("Beef ") else r["sheet"]
        primal_ord.setdefault(p, r["sheet_ord"])
        d = cuts.setdefault(p, {})
        if r["name"] in d:
            d[r["name"]] = (d[r["name"]][0], split_syn(r["synonyms"]))
        else:
            d[r["name"]] = (r["row"], split_syn(r["synonyms"]))
    out = {p: sorted([(n, o, s) for n, (o, s) in d.items()], key=lambda x: (x[1], x[0]))
           for p, d in cuts.items()}
    return out, sorted(primal_ord, key=lambda p: (primal_ord[p], p))


def grade_taxonomy(tax_rows):
    d = {}
    for r in sorted(tax_rows, key=lambda r: r["row"]):
        if r["sheet"] != "Grades" or r["name"] is None:
            continue
        if r["name"] in d:
            d[r["name"]] = (d[r["name"]][0], split_syn(r["synonyms"]))
        else:
            d[r["name"]] = (r["row"], split_syn(r["synonyms"]))
    return sorted([(n, o, s) for n, (o, s) in d.items()], key=lambda x: (x[1], x[0]))


def subprimal(desc, cuts):
    if desc is None:
        return None
    for name, _, syns in cuts:
        terms = [name] + [s for s in syns if s != ""]
        if whole(terms).search(desc):
            return name.lower()
    return None


def route(category, primals):
    if category is None:
        return None
    for p in primals:
        if category == "Beef " + p:
            return p
    low = category.lower()
    if "beef" in low or "steak" in low:
        for p in primals:
            if p.lower() in low:
                return p
    return None


# ---- replies ----------------------------------------------------------------------
def _strict(text):
    try:
        return True, json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return False, None


def parse(response):
    """(status, fields dict, raw fields dict)."""
    if response is None:
        return "failed", {}, {}
    if response == "":
        return "empty_text", {}, {}
    cands = [response]
    i, j = response.find("{"), response.rfind("}")
    span = response[i:j + 1] if i >= 0 and j > i else None
    if span is not None:
        cands.append(span)
    m = re.search(r"```(?:json)?\s*(.*?)\s*```", response, re.DOTALL)
    if m:
        cands.append(m.group(1))
    for c in cands:
        ok, val = _strict(c)
        if ok:
            if not isinstance(val, dict):
                return "not_object", {}, {}
            if not val:
                return "empty", {}, {}
            raw = dict(val)
            f = {}
            for k in ["species", "primal", "subprimal", "grade", "size_uom", "brand"]:
                v = val.get(k)
                f[k] = v if isinstance(v, str) and v != "null" else None
            sz = val.get("size")
            if isinstance(sz, bool):
                sz = None
            elif isinstance(sz, (int, float)):
                sz = float(sz)
            elif isinstance(sz, str):
                try:
                    sz = float(sz)
                except ValueError:
                    sz = None
            else:
                sz = None
            f["size"] = sz
            return "ok", f, raw
    return ("invalid_json" if span is not None else "no_json"), {}, {}


VALID_UNITS = {"oz", "lb", "#", "g", "kg", "in", "inch", "inches"}


def score(sub, gr, sz, uom, cut_names, grade_terms):
    """(subprimal, grade, confidence, needs_review)."""
    pts, review = 50, False
    canon = {c.lower() for c in cut_names}

    def present(v):
        return v is not None and v != ""

    if present(sub):
        if sub.lower() in canon:
            pts += 30
            sub = sub.lower()
        else:
            review = True
    if present(gr):
        if gr.lower() in grade_terms:
            pts += 10
            gr = grade_terms[gr.lower()]
        else:
            review = True
    if present(uom):
        if uom in VALID_UNITS:
            pts += 5
        else:
            review = True
    if present(sub) or present(gr) or (sz is not None and sz != 0):
        pts += 5
    return sub, gr, min(pts, 100) / 100, review or pts < 60


def grade_term_map(grades):
    m = {}
    for name, _, syns in grades:
        for t in [name] + syns:
            m.setdefault(t.lower(), name.lower())
    return m


def request_key(context, desc):
    return hashlib.sha256(f"{context}:{desc}".encode()).hexdigest()


def split_line(text, sep):
    return next(csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True))


def isnan(x):
    return x is not None and isinstance(x, float) and math.isnan(x)


# ---- extraction ------------------------------------------------------------------
def choose_replies(log, model, usable_statuses=("ok", "empty")):
    """{(context, description): log row} with the newest usable reply, else the newest of any."""
    best = {}
    for r in {r["reply_id"]: r for r in log}.values():
        if r["model"] != model:
            continue
        u = r["response"] is not None and parse(r["response"])[0] in usable_statuses
        rank = (u, r["requested_at"], r["reply_id"])
        key = (r["context"], r["description"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: v[1] for k, v in best.items()}


def hybrid(inv_rows, log, tax, context="Beef Chuck", model="compact-chat-1"):
    cuts, primals = cut_taxonomy(tax)
    gmap = grade_term_map(grade_taxonomy(tax))
    primal = route(context, primals)
    cut_list = cuts.get(primal, [])
    names = [c[0] for c in cut_list]
    chosen = choose_replies(log, model)
    out = []
    for row in inv_rows:
        d = row["product_description"]
        rep = chosen.get((context, d)) if d is not None else None
        status, fields, _ = parse(rep["response"]) if rep else (None, {}, {})
        base = {"source_filename": row["source_filename"], "row_number": row["row_number"]}
        if d is None or status in ("no_json", "invalid_json", "not_object"):
            out.append({**base, "subprimal": None, "grade": None, "size": None, "size_uom": None,
                        "brand": None, "bone_in": False, "confidence": 0.0, "needs_review": True})
            continue
        if status == "ok":
            sub, gr, sz, uom, br = (fields["subprimal"], fields["grade"], fields["size"],
                                    fields["size_uom"], fields["brand"])
        else:
            sub = subprimal(d, cut_list)
            gr = grade(d)
            sz, uom = size(d)
            br = brand(d)
        s_sub, s_gr, conf, review = score(sub, gr, sz, uom, names, gmap)
        out.append({**base, "subprimal": s_sub, "grade": s_gr, "size": sz, "size_uom": uom,
                    "brand": br, "bone_in": bone_in(d), "confidence": conf, "needs_review": review})
    return out


BACKFILL = [("prime", "Prime"), ("choice", "Choice"), ("select", "Select"), ("wagyu", "Wagyu"),
            ("angus", "Angus"), ("creekstone angus", "Creekstone Angus"), ("utility", "Utility"),
            ("nr", "NR")]


def backfill(desc, raw):
    """(grade, size, size_uom) after filling an empty grade or size from the text."""
    g = raw.get("grade")
    gr = g if isinstance(g, str) and g != "null" else None
    if g is None or g in ("", "null"):
        gr = None
        for w, v in BACKFILL:
            if whole([w], flags=0, flexible=True).search(desc.lower()):
                gr = v
                break
    s = raw.get("size")
    try:
        sz = None if s is None or isinstance(s, bool) else float(s)
    except ValueError:
        sz = None
    u = raw.get("size_uom")
    uom = u if isinstance(u, str) and u != "null" else None
    if sz is None or sz == 0:
        fs, fu = size(desc, SIZE_LOWER)
        if fs is not None:
            sz, uom = fs, fu
    return gr, sz, uom
