"""Signature rules for licence detection.

A rule is a regular expression over normalised text: lower-case words with one
space between them, so `Version 2.0` reads `version 2 0`. Each rule names a
keyword that a text must hold before the expression is tried.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    weight: float  # how sure a detection is that the text is under this licence


#: Label, keyword and name of each licence as it is written in running text.
LICENSES = [
    ("0bsd", "bsd", r"(?:0bsd|bsd zero clause license|zero clause bsd)"),
    ("afl-3.0", "academic free", r"academic free license(?: v(?:ersion)?)?(?: 3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: v(?:ersion)?)?(?: ?3(?: 0)?)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version)? 1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?license(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)?(?: 2(?: 0)?)?"),
    ("beerware", "beer", r"beer ?ware license"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license(?: 1 0 0)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source license(?: 1 1)?"),
    ("cc-by-3.0", "cc", r"cc by 3 0"),
    ("cc-by-4.0", "cc", r"cc by 4 0"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cddl-1.0", "distribution license", r"common development and distribution license(?: version)?(?: 1 0)?"),
    ("cecill-2.1", "cecill", r"cecill(?: free software license)?(?: agreement)?(?: 2 1)?"),
    ("cpl-1.0", "common public", r"common public license(?: version)?(?: 1 0)?"),
    ("ecl-2.0", "educational", r"educational community license(?: version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: v(?:ersion)?)? 1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: v(?:ersion)?)? 2(?: 0)?"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: v(?:ersion)?)?(?: 1 2)?"),
    ("gfdl-1.3", "free documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public license v(?:ersion)? ?1"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license v(?:ersion)? ?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license v(?:ersion)? ?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"gpl ?v?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"gpl ?v?3(?: 0)?"),
    ("isc", "isc", r"isc license"),
    ("json", "json", r"json license"),
    ("lgpl-2.1", "general public", r"(?:gnu )?(?:lesser|library) general public license(?: v(?:ersion)?)? ?2(?: [01])?"),
    ("lgpl-3.0", "general public", r"(?:gnu )?lesser general public license(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("lppl-1.3c", "latex", r"latex project public license(?: version)?(?: 1 3c?)?"),
    ("mit", "mit", r"mit license"),
    ("mit-0", "mit", r"mit (?:0|no attribution)(?: license)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: v(?:ersion)?)? 1(?: 1)?"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: v(?:ersion)?)? 2(?: 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl-1.0", "open database", r"open database license(?: 1 0)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("osl-3.0", "open software", r"open software license(?: v(?:ersion)?)?(?: 3 0)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("psf-2.0", "python software", r"python software foundation license(?: version)?(?: 2)?"),
    ("sspl-1.0", "server side", r"server side public license(?: version)?(?: 1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: v(?:ersion)?)?(?: 1 0)?"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("wtfpl", "public license", r"do what the f\w+ you want to public license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl-2.1", "zope", r"zope public license(?: version)?(?: 2 1)?"),
]

#: How a text can refer to a licence: what stands before its name, priority and weight.
REFERENCES = [
    (r"(?:is|are|be) (?:re)?licensed under (?:the )?(?:terms of )?(?:the )?", 40, 0.95),
    (r"licensed under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", 30, 0.9),
    (r"(?:distributed|released|published|available|provided) under (?:the )?(?:terms of )?(?:the )?", 30, 0.9),
    (r"", 10, 0.5),
]

#: Sentences that stand in a licence's own text or in notices without its name.
SENTENCES = [
    Rule("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 50, 1.0),
    Rule("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose", 50, 1.0),
    Rule("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification", 50, 0.95),
    Rule("bsd-3-clause", "neither the name", r"neither the name of .{1,80}? nor the names of its contributors", 55, 0.95),
    Rule("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software", 56, 0.95),
    Rule("gpl", "redistribute it", r"free software you can redistribute it and or modify it", 45, 0.9),
    Rule("zlib", "express or implied", r"provided as is without any express or implied warranty in no event will the authors", 50, 0.9),
    Rule("unlicense", "public domain", r"free and unencumbered software released into the public domain", 50, 1.0),
    Rule("public-domain", "public domain", r"(?:in|into|to) the public domain", 20, 0.7),
    Rule("warranty-disclaimer", "as is", r"(?:software|work|material) is provided as is", 15, 0.4),
    Rule("copyright-notice", "copyright", r"copyright (?:c )?(?:19|20)\d\d", 15, 0.3),
    Rule("proprietary", "confidential", r"(?:proprietary and confidential|confidential and proprietary)", 35, 0.9),
    Rule("proprietary", "prohibited", r"(?:unauthori[sz]ed )?(?:copying|reproduction|redistribution) (?:of this \w+ )?(?:is )?(?:strictly )?prohibited", 35, 0.8),
    Rule("permission-required", "permission", r"without (?:the )?(?:prior )?(?:express )?written permission", 15, 0.5),
]

#: Phrases that are always reported.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def _tag(label: str) -> str:
    return "".join(c if c.isalnum() else " " for c in label)


def signature_rules() -> list[Rule]:
    """All rules: every licence in every way of reference, its identifier in a file header, and the sentences."""
    named = [
        Rule(label, keyword, before + name, priority, weight)
        for label, keyword, name in LICENSES
        for before, priority, weight in REFERENCES
    ]
    tags = [
        Rule(label, "license identifier", rf"(?:spdx )?license identifier {_tag(label)}(?: only| or later)?", 60, 1.0)
        for label in dict.fromkeys(x[0] for x in LICENSES)
    ]
    return [*named, *tags, *SENTENCES]
