"""Signatures of licence notices: which words give a licence away, in which order of trust."""

from __future__ import annotations

from typing import NamedTuple

#: White space and signs between the words of a notice.
GAP = r"[\s\p{Punct}]++"


class Rule(NamedTuple):
    """``pattern`` is tried only on texts that hold ``keyword``; a lower ``rank`` is trusted more."""

    keyword: str
    rank: int
    label: str
    pattern: str


#: label, keyword, how the name is written, identifier prefix of the SPDX list, address of the text
FAMILIES = (
    ("afl", "academic", r"academic free licen[sc]e", "AFL", "opensource.org/licenses/afl"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", "AGPL", "gnu.org/licenses/agpl"),
    ("apache", "apache", r"apache(?: software)?(?: public)? licen[sc]e", "Apache", "apache.org/licenses"),
    ("apsl", "apple", r"apple public source licen[sc]e", "APSL", "opensource.apple.com/apsl"),
    ("artistic", "artistic", r"(?:clarified )?artistic licen[sc]e", "Artistic", "perlfoundation.org/artistic"),
    ("bsd", "bsd", r"(?:new |modified |simplified |revised )?bsd(?: [0-4] ?clause)? licen[sc]e", "BSD", "opensource.org/licenses/bsd"),
    ("bsl", "boost", r"boost software licen[sc]e", "BSL", "boost.org/license"),
    ("busl", "business", r"business source licen[sc]e", "BUSL", "mariadb.com/bsl"),
    ("cc-by", "attribution", r"creative commons attribution(?! ?(?:non|no|share))(?: [0-9.]+)?(?: \w+)? licen[sc]e", "CC-BY-[0-9]", "creativecommons.org/licenses/by/"),
    ("cc-by-nc", "commons", r"creative commons attribution ?non ?commercial(?! ?(?:no|share))", "CC-BY-NC-[0-9]", "creativecommons.org/licenses/by-nc/"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution ?non ?commercial ?no ?deriv\w+", "CC-BY-NC-ND", "creativecommons.org/licenses/by-nc-nd/"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution ?non ?commercial ?share ?alike", "CC-BY-NC-SA", "creativecommons.org/licenses/by-nc-sa/"),
    ("cc-by-nd", "commons", r"creative commons attribution ?no ?deriv\w+", "CC-BY-ND", "creativecommons.org/licenses/by-nd/"),
    ("cc-by-sa", "commons", r"creative commons attribution ?share ?alike", "CC-BY-SA", "creativecommons.org/licenses/by-sa/"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", "CC0", "creativecommons.org/publicdomain/zero"),
    ("cddl", "distribution", r"common development and distribution licen[sc]e", "CDDL", "opensource.org/licenses/cddl"),
    ("cecill", "cecill", r"cecill(?: [bc])? (?:free software )?licen[sc]e", "CECILL", "cecill.info/licences"),
    ("cpl", "common", r"common public licen[sc]e", "CPL", "opensource.org/licenses/cpl"),
    ("ecl", "educational", r"educational community licen[sc]e", "ECL", "opensource.org/licenses/ecl"),
    ("elastic", "elastic", r"elastic licen[sc]e", "Elastic", "elastic.co/licensing/elastic-license"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", "EPL", "eclipse.org/legal/epl"),
    ("eupl", "european", r"european union public licen[sc]e", "EUPL", "joinup.ec.europa.eu/licence/european-union-public-licence"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", "GFDL", "gnu.org/licenses/fdl"),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e", "GPL", "gnu.org/licenses/gpl"),
    ("isc", "isc", r"isc licen[sc]e", "ISC", "opensource.org/licenses/isc"),
    ("lgpl", "lesser", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "LGPL", "gnu.org/licenses/lgpl"),
    ("lppl", "latex", r"latex project public licen[sc]e", "LPPL", "latex-project.org/lppl"),
    ("mit", "mit", r"mit(?: x11)? licen[sc]e", "MIT", "opensource.org/licenses/mit"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", "MPL", "mozilla.org/mpl"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", "MS-PL", "opensource.org/licenses/ms-pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", "MS-RL", "opensource.org/licenses/ms-rl"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source licen[sc]e", "NCSA", "opensource.org/licenses/ncsa"),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e", "ODbL", "opendatacommons.org/licenses/odbl"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e", "ODC-By", "opendatacommons.org/licenses/by"),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e", "OFL", "scripts.sil.org/ofl"),
    ("openssl", "openssl", r"openssl licen[sc]e", "OpenSSL", "openssl.org/source/license"),
    ("osl", "open", r"open software licen[sc]e", "OSL", "opensource.org/licenses/osl"),
    ("php", "php", r"php licen[sc]e", "PHP", "php.net/license"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", "PostgreSQL", "postgresql.org/about/licence"),
    ("psf", "python", r"python software foundation licen[sc]e", "PSF", "docs.python.org/license"),
    ("sspl", "server", r"server side public licen[sc]e", "SSPL", "mongodb.com/licensing/server-side-public-license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", "Unlicense", "unlicense.org"),
    ("vim", "vim", r"vim licen[sc]e", "Vim", "vimhelp.org/uganda"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[sc]e", "W3C", "w3.org/consortium/legal"),
    ("wtfpl", "wtfpl", r"wtfpl", "WTFPL", "wtfpl.net"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", "Zlib", "zlib.net/zlib_license"),
    ("zpl", "zope", r"zope public licen[sc]e", "ZPL", "opensource.org/licenses/zpl"),
)

#: Notices that name no licence of the families, or name it briefly.
NOTICES = (
    Rule("cc", 1, "cc-by-nc-nd", r"\bcc by nc nd\b"),
    Rule("cc", 1, "cc-by-nc-sa", r"\bcc by nc sa\b"),
    Rule("cc", 2, "cc-by-nc", r"\bcc by nc\b"),
    Rule("cc", 2, "cc-by-nd", r"\bcc by nd\b"),
    Rule("cc", 2, "cc-by-sa", r"\bcc by sa\b"),
    Rule("cc", 3, "cc-by", r"\bcc by\b"),
    Rule("reserved", 3, "reserved", r"\ball rights reserved\b"),
    Rule("reserved", 3, "reserved", r"\b(?:no|some) rights reserved\b"),
    Rule("domain", 3, "public-domain", r"\b(?:released|dedicated|placed) (?:in ?to|to|in) the public domain\b"),
    Rule("proprietary", 3, "proprietary", r"\bproprietary and confidential\b"),
    Rule("permission", 2, "mit", r"\bpermission is hereby granted free of charge to any person obtaining a copy\b"),
    Rule("permission", 2, "isc", r"\bpermission to use copy modify and or distribute this software for any purpose\b"),
    Rule("redistribution", 2, "bsd", r"\bredistribution and use in source and binary forms with or without modification\b"),
)


def _spaced(pattern: str) -> str:
    return pattern.replace(" ?", "(?:" + GAP + ")?").replace(" ", GAP)


def rules() -> list[Rule]:
    """All signatures: five for each family (identifier, grant, name with version, address, name), then the notices."""
    found = []
    for label, keyword, name, identifier, address in FAMILIES:
        version = r" (?:version |v)?[0-9]+(?:\.[0-9]+)*"
        found += [
            Rule("spdx", 1, label, r"\bspdx-license-identifier:\s*" + identifier.lower() + r"[\w.+-]*"),
            Rule(keyword, 1, label, _spaced(r"\b(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?" + name + "(?:" + version + ")?")),
            Rule(keyword, 2, label, _spaced(r"\b" + name + version)),
            Rule(address.split("/")[0], 2, label, r"\b" + address.replace(".", r"\.")),
            Rule(keyword, 3, label, _spaced(r"\b" + name + r"\b")),
        ]
    return found + [r._replace(pattern=_spaced(r.pattern)) for r in NOTICES]
