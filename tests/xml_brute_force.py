"""A brute-force, single-process reading of citation elements with ElementTree.

Tests compare the Spark extraction against this plain-Python version of the
same field rules, element by element.
"""

import re
import xml.etree.ElementTree as ET


def parse(xml):
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def own_text(el):
    if el is None:
        return None
    parts = [el.text or ""] + [(c.tail or "") for c in el]
    return "".join(parts).strip()


def child_text(el, path):
    found = el.find(path) if el is not None else None
    return own_text(found)


def pmid(root):
    text = child_text(root, "MedlineCitation/PMID")
    if text is None:
        return None
    try:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        return int(text)
    except ValueError:
        return None


def date_revised(root):
    rev = root.find("MedlineCitation/DateRevised")
    if rev is None:
        return "0000-00-00"
    year = child_text(rev, "Year")
    if not year:
        return "0000-00-00"
    month = child_text(rev, "Month") or ""
    day = child_text(rev, "Day") or ""
    return f"{year}-{month}-{day}"


def journal_issn(root):
    return child_text(root, "MedlineCitation/Article/Journal/ISSN") or ""


def journal_title(root):
    return child_text(root, "MedlineCitation/Article/Journal/Title") or ""


def publication_year(root):
    pub = root.find("MedlineCitation/Article/Journal/JournalIssue/PubDate")
    if pub is None:
        return ""
    m = re.search(r"[0-9]{4}", "".join(pub.itertext()))
    return m.group(0) if m else ""


def doi(root, match="loose"):
    for aid in root.findall("PubmedData/ArticleIdList/ArticleId"):
        kind = aid.get("IdType") or ""
        text = own_text(aid) or ""
        if match == "loose":
            hit = "doi" in (kind + " " + text).lower()
        else:
            hit = kind.lower() == "doi"
        if hit:
            return text.lower()
    return ""


def _inline(children):
    out = []
    for c in children:
        own = own_text(c)
        out.append(own if own else " ".join(own_text(i) for i in c.findall("i")))
    return " ".join(out)


def article_title(root):
    t = root.find("MedlineCitation/Article/ArticleTitle")
    if t is None:
        return ""
    own = own_text(t)
    if own:
        return own
    for tag in ("b", "sup"):
        kids = t.findall(tag)
        if kids:
            return _inline(kids)
    kids = t.findall("i")
    if kids:
        return " ".join(own_text(i) for i in kids)
    return ""


def abstract(root):
    return "".join(own_text(s) for s in root.findall("MedlineCitation/Article/Abstract/AbstractText"))


def grant_ids(root):
    out = []
    for g in root.findall("MedlineCitation/Article/GrantList/Grant"):
        gid = g.find("GrantID")
        if gid is not None:
            out.append(own_text(gid))
    return out


def mesh_ids(root):
    out = []
    for d in root.findall("MedlineCitation/MeshHeadingList/MeshHeading/DescriptorName"):
        if d.get("Type") == "Geographic" or d.get("UI") is None:
            continue
        out.append(d.get("UI"))
    return out


def chemical_ids(root):
    out = []
    for n in root.findall("MedlineCitation/ChemicalList/Chemical/NameOfSubstance"):
        ui = n.get("UI")
        if ui and ui[0] in "Cc":
            out.append(ui)
    return out


def record(root, file_name):
    return {
        "pmid": pmid(root),
        "mesh": mesh_ids(root),
        "grants": grant_ids(root),
        "year": publication_year(root),
        "journal_issn": journal_issn(root),
        "journal_title": journal_title(root),
        "chemical": chemical_ids(root),
        "doi": doi(root),
        "title": article_title(root),
        "abstract": abstract(root),
        "date_revised": date_revised(root),
        "source_file": file_name.split(".")[0],
    }
