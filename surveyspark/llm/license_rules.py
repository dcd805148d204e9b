"""License signatures: what each license is called, and the rules made from that."""

from __future__ import annotations

import re
from typing import NamedTuple

# label, SPDX identifiers as a pattern, pattern of its names, a keyword that every name contains, and
# its home on the web as a pattern (or None). More specific licenses stand before general ones.
# A keyword is a single word, as any blank of a pattern may be a line break.
LICENSES = (
    ("agpl-3.0", r"agpl-3\.0(?:-only|-or-later|\+)?", r"(?:gnu )?affero general public license(?:,? (?:v(?:ersion|\.)? ?)?3(?:\.0)?)?|agpl ?v?3", "agpl|affero", r"gnu\.org/licenses/agpl"),
    ("lgpl-2.1", r"lgpl-2\.1(?:-only|-or-later|\+)?", r"(?:gnu )?lesser general public license,? (?:v(?:ersion|\.)? ?)?2\.1|lgpl ?v?2\.1", "lesser|lgpl", r"gnu\.org/licenses/(?:old-licenses/)?lgpl-2\.1"),
    ("lgpl-3.0", r"lgpl-3\.0(?:-only|-or-later|\+)?", r"(?:gnu )?lesser general public license,? (?:v(?:ersion|\.)? ?)?3(?:\.0)?|lgpl ?v?3", "lesser|lgpl", r"gnu\.org/licenses/lgpl-3\.0"),
    ("lgpl", r"lgpl", r"(?:gnu )?(?:lesser|library) general public license|lgpl(?: ?v?2)?", "lesser|library|lgpl", r"gnu\.org/licenses/lgpl"),
    ("gpl-2.0", r"gpl-2\.0(?:-only|-or-later|\+)?", r"(?:gnu )?general public license,? (?:v(?:ersion|\.)? ?)?2(?:\.0)?|gpl ?v?2", "general|gpl", r"gnu\.org/licenses/(?:old-licenses/)?gpl-2\.0"),
    ("gpl-3.0", r"gpl-3\.0(?:-only|-or-later|\+)?", r"(?:gnu )?general public license,? (?:v(?:ersion|\.)? ?)?3(?:\.0)?|gpl ?v?3", "general|gpl", r"gnu\.org/licenses/gpl-3\.0"),
    ("gpl", r"gpl", r"gnu general public license|gnu gpl", "gnu", r"gnu\.org/licenses/gpl"),
    ("gfdl", r"gfdl-1\.[1-3](?:-only|-or-later)?", r"gnu free documentation license", "documentation", r"gnu\.org/licenses/fdl"),
    ("apache-1.1", r"apache-1\.1", r"apache software license,? (?:v(?:ersion|\.)? ?)?1\.1", "apache", r"apache\.org/licenses/license-1\.1"),
    ("apache-2.0", r"apache-2\.0", r"apache(?: software)? license,? (?:v(?:ersion|\.)? ?)?2(?:\.0)?|apache ?2\.0 license", "apache", r"apache\.org/licenses/license-2\.0"),
    ("apache", r"apache", r"apache(?: software)? license", "apache", r"apache\.org/licenses"),
    ("mit-0", r"mit-0", r"mit no attribution(?: license)?", "attribution", None),
    ("mit", r"mit", r"(?:the )?(?:mit|expat) license", "license", r"opensource\.org/licenses?/mit"),
    ("bsd-2-clause", r"bsd-2-clause", r"(?:bsd 2-clause|2-clause bsd|simplified bsd|freebsd)(?: license)?", "bsd", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-3-clause", r"bsd-3-clause", r"(?:bsd 3-clause|3-clause bsd|new bsd|modified bsd)(?: license)?", "bsd", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-4-clause", r"bsd-4-clause", r"(?:bsd 4-clause|4-clause bsd|original bsd)(?: license)?", "bsd", None),
    ("0bsd", r"0bsd", r"(?:bsd zero clause|zero-clause bsd)(?: license)?", "bsd", r"opensource\.org/licenses?/0bsd"),
    ("bsd", r"bsd", r"bsd(?:-style)? license", "bsd", None),
    ("isc", r"isc", r"isc license", "isc", r"opensource\.org/licenses?/isc"),
    ("mpl-1.1", r"mpl-1\.1", r"mozilla public license,? (?:v(?:ersion|\.)? ?)?1\.1", "mozilla", r"mozilla\.org/mpl/1\.1"),
    ("mpl-2.0", r"mpl-2\.0", r"mozilla public license,? (?:v(?:ersion|\.)? ?)?2(?:\.0)?", "mozilla", r"mozilla\.org/mpl/2\.0"),
    ("mpl", r"mpl", r"mozilla public license", "mozilla", r"mozilla\.org/mpl"),
    ("epl-1.0", r"epl-1\.0", r"eclipse public license(?: -)?,? (?:v(?:ersion|\.)? ?)?1(?:\.0)?", "eclipse", r"eclipse\.org/legal/epl-v10"),
    ("epl-2.0", r"epl-2\.0", r"eclipse public license(?: -)?,? (?:v(?:ersion|\.)? ?)?2(?:\.0)?", "eclipse", r"eclipse\.org/legal/epl-(?:v20|2\.0)"),
    ("epl", r"epl", r"eclipse public license", "eclipse", r"eclipse\.org/legal/epl"),
    ("eupl", r"eupl-1\.[12]", r"european union public licen[cs]e", "european", r"joinup\.ec\.europa\.eu/.{0,40}eupl"),
    ("cddl", r"cddl-1\.[01]", r"common development and distribution license", "distribution", r"opensource\.org/licenses?/cddl"),
    ("cpl", r"cpl-1\.0", r"common public license", "common", None),
    ("artistic-2.0", r"artistic-2\.0", r"artistic license,? (?:v(?:ersion|\.)? ?)?2(?:\.0)?", "artistic", r"opensource\.org/licenses?/artistic-2\.0"),
    ("artistic", r"artistic-1\.0(?:-perl)?", r"artistic license", "artistic", None),
    ("zlib", r"zlib", r"zlib(?:/libpng)? license", "zlib", r"opensource\.org/licenses?/zlib"),
    ("boost", r"bsl-1\.0", r"boost software license", "boost", r"boost\.org/license_1_0"),
    ("unlicense", r"unlicense", r"(?:the )?unlicense(?: license)?", "unlicense", r"unlicense\.org"),
    ("wtfpl", r"wtfpl", r"do what the f\S{1,6} you want to public license|wtfpl", "want|wtfpl", r"wtfpl\.net"),
    ("python", r"(?:psf|python)-2\.0", r"python software foundation license", "python", r"docs\.python\.org/3/license"),
    ("postgresql", r"postgresql", r"postgresql license", "postgresql", None),
    ("openssl", r"openssl", r"openssl license", "openssl", None),
    ("ofl-1.1", r"ofl-1\.1", r"sil open font license", "font", r"scripts\.sil\.org/ofl|openfontlicense\.org"),
    ("odbl", r"odbl-1\.0", r"open database license|odbl", "database|odbl", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", r"odc-by-1\.0", r"open data commons attribution license", "commons", r"opendatacommons\.org/licenses/by"),
    ("pddl", r"pddl-1\.0", r"public domain dedication and licen[cs]e", "dedication", r"opendatacommons\.org/licenses/pddl"),
    ("cc0", r"cc0-1\.0", r"cc0(?: 1\.0)?(?: universal)?|creative commons zero", "cc0|zero", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", r"cc-by-nc-nd-[1-4]\.[05]", r"cc(?: |-)by-nc-nd|attribution-noncommercial-noderiv(?:ative)?s", "-nd|noderiv", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", r"cc-by-nc-sa-[1-4]\.[05]", r"cc(?: |-)by-nc-sa|attribution-noncommercial-sharealike", "-sa|sharealike", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", r"cc-by-nc-[1-4]\.[05]", r"cc(?: |-)by-nc|attribution-noncommercial", "-nc|noncommercial", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nd", r"cc-by-nd-[1-4]\.[05]", r"cc(?: |-)by-nd|attribution-noderiv(?:ative)?s", "-nd|noderiv", r"creativecommons\.org/licenses/by-nd"),
    ("cc-by-sa", r"cc-by-sa-[1-4]\.[05]", r"cc(?: |-)by-sa|attribution-sharealike", "-sa|sharealike", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", r"cc-by-[1-4]\.[05]", r"creative commons attribution(?: [1-4]\.[05])?(?: international)?(?: license)?", "commons", r"creativecommons\.org/licenses/by/"),
    ("ms-pl", r"ms-pl", r"microsoft public license", "microsoft", None),
    ("ms-rl", r"ms-rl", r"microsoft reciprocal license", "microsoft", None),
    ("upl", r"upl-1\.0", r"universal permissive license", "permissive", None),
    ("elastic", r"elastic-2\.0", r"elastic license(?: 2\.0)?", "elastic", r"elastic\.co/licensing/elastic-license"),
    ("sspl", r"sspl-1\.0", r"server side public license", "server", None),
    ("busl", r"busl-1\.1", r"business source license", "business", r"mariadb\.com/bsl11"),
    ("openrail", r"openrail(?:-m|\+\+-m)?", r"(?:bigscience )?open ?rail(?:-m| license)", "rail", None),
    ("blueoak", r"blueoak-1\.0\.0", r"blue oak model license", "oak", r"blueoakcouncil\.org/license"),
    ("public-domain", r"public-domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain", "domain", None),
)

# What a license of which no name was found says about itself.
PHRASES = (
    ("mit", "hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("isc", "permission", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification"),
    ("zlib", "warranty", r"provided ['\"]?as-is['\"]?, without any express or implied warranty"),
    ("proprietary", "reserved", r"\ball rights reserved\b"),
)


class Rule(NamedTuple):
    """`priority` 0 is the strongest evidence; `confidence` says how sure a match is."""

    label: str
    priority: int
    confidence: float
    keywords: tuple[str, ...]
    pattern: re.Pattern


def _rule(label: str, priority: int, confidence: float, keywords: str, pattern: str) -> Rule:
    spaced = pattern.replace(" ?", r"\s{0,8}").replace(" ", r"\s{1,8}")
    return Rule(label, priority, confidence, tuple(keywords.split("|")), re.compile(rf"(?<![a-z0-9]){spaced}(?![a-z0-9])"))


def license_rules() -> tuple[Rule, ...]:
    """Five signatures per license, strongest first, and the typical phrases."""
    rules = []
    for label, spdx, names, keywords, home in LICENSES:
        rules.append(_rule(label, 0, 1.0, "spdx", rf"spdx-license-identifier: ?\(?{spdx}"))
        rules.append(_rule(label, 1, 0.95, keywords, rf"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?(?:{names})"))
        rules.append(_rule(label, 1, 0.95, "license|licence", rf"licen[cs]e['\"]? ?[:=] ?['\"]?(?:{spdx})"))
        if home:
            rules.append(_rule(label, 2, 0.9, ".org|com/|net|eu/|co/", rf"(?:https?://)?(?:www\.)?(?:{home})"))
        rules.append(_rule(label, 3, 0.8, keywords, rf"(?:{names})"))
    for label, keyword, pattern in PHRASES:
        rules.append(_rule(label, 4, 0.3 if label == "proprietary" else 0.7, keyword, pattern))
    return tuple(rules)
