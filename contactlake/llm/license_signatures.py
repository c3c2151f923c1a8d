"""Signatures of licences: expressions over words in lower case, each followed by one space.

Each entry gives a label, words that every match holds, and the expression.
``{v}`` stands for an optional "version" or "v".  Earlier entries go before
later ones where both match the same words.
"""

from __future__ import annotations

# Sentences of licence texts and notices that name no licence.
TEXTS = [
    ("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided"),
    ("isc", "permission to use copy modify and", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission to use copy modify and", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd-2-clause", "redistributions of source code must retain", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-3-clause", "to endorse or promote products", "(?:neither the names? of|the names? of)(?: \\S+){1,16} may (?:not )?be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials mentioning features", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2.0", "licensed under the apache license", "licensed under the apache license {v}2 0 the license you may not use this file except in compliance with the license"),
    ("mpl-2.0", "subject to the terms of the mozilla", "(?:this source code form is )?subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("mpl-1.1", "subject to the mozilla public license", "the contents of this file are subject to the mozilla public license {v}1 1"),
    ("gpl-3.0-or-later", "redistribute it and or modify", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2.0-or-later", "redistribute it and or modify", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("lgpl-2.1-or-later", "redistribute it and or modify", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"),
    ("lgpl-3.0-or-later", "redistribute it and or modify", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("agpl-3.0-or-later", "redistribute it and or modify", "redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gfdl", "permission is granted to copy", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("unlicense", "released into the public domain", "this is free and unencumbered software released into the public domain"),
    ("zlib", "without any express or implied warranty", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("bsl-1.0", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("wtfpl", "you just do what", "you just do what the \\S+ you want to"),
    ("ofl-1.1", "copyright", "this font software is licensed under the sil open font license {v}1 1(?: \\S+){0,30} copyright"),
    ("postgresql", "permission to use copy modify and", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("x11", "copyright holder shall not be used", "except as contained in this notice the name of (?:a|the) copyright holder shall not be used in advertising"),
    ("cc0-1.0", "waived all copyright", "(?:has|have) waived all copyright and related or neighbou?ring rights"),
    ("openssl", "openssl toolkit", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("json", "shall be used for good not evil", "the software shall be used for good not evil"),
    ("beerware", "buy me a beer", "(?:if we meet some day and you think this stuff is worth it )?you can buy me a beer in return"),
]

# Names of licences, the exact version before the family.
NAMES = [
    ("0bsd", "bsd", "(?:zero clause|0 clause|0) bsd(?: license)?"),
    ("aal", "attribution assurance license", "attribution assurance license"),
    ("afl-3.0", "academic free license", "academic free license {v}3 0"),
    ("afl-2.1", "academic free license", "academic free license {v}2 1"),
    ("afl", "academic free license", "academic free license"),
    ("apache-1.0", "apache", "apache(?: software)? license {v}1 0"),
    ("apache-1.1", "apache", "apache(?: software)? license {v}1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)? {v}2(?: 0)?"),
    ("apache", "apache", "apache(?: software)? licen[cs]e"),
    ("apsl-2.0", "apple public source license", "apple public source license {v}2(?: 0)?"),
    ("apsl", "apple public source license", "apple public source license"),
    ("artistic-2.0", "artistic license", "artistic license {v}2(?: 0)?"),
    ("artistic-1.0", "artistic license", "artistic license {v}1(?: 0)?"),
    ("artistic", "artistic license", "artistic license"),
    ("beerware", "beer", "(?:the )?beer ?ware license"),
    ("blueoak-1.0.0", "blue oak model license", "blue oak model license(?: {v}1 0 0)?"),
    ("bsd-1-clause", "bsd", "(?:1|one) clause bsd(?: license)?"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: license)?"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause(?: license)?"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd) bsd license"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: license)?"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause(?: license)?"),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified) bsd license"),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd(?: license)?"),
    ("bsd-4-clause", "bsd", "(?:original|old) bsd license"),
    ("bsd", "bsd", "bsd(?: style| type)? licen[cs]ed?"),
    ("bsl-1.0", "boost software license", "boost software license(?: {v}1 0)?"),
    ("busl-1.1", "business source license", "business source license(?: {v}1 1)?"),
    ("cal-1.0", "cryptographic autonomy license", "cryptographic autonomy license(?: {v}1 0)?"),
    ("catosl-1.1", "computer associates trusted", "computer associates trusted open source license(?: {v}1 1)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "creative commons zero", "creative commons zero(?: {v}1 0)?"),
    ("cddl-1.0", "common development and distribution", "common development and distribution license {v}1 0"),
    ("cddl-1.1", "common development and distribution", "common development and distribution license {v}1 1"),
    ("cddl", "common development and distribution", "common development and distribution license"),
    ("cdla-permissive-2.0", "community data license agreement", "community data license agreement permissive {v}2(?: 0)?"),
    ("cdla-permissive-1.0", "community data license agreement", "community data license agreement permissive(?: {v}1(?: 0)?)?"),
    ("cdla-sharing-1.0", "community data license agreement", "community data license agreement sharing(?: {v}1(?: 0)?)?"),
    ("cecill-b", "cecill", "cecill b(?: license)?"),
    ("cecill-c", "cecill", "cecill c(?: license)?"),
    ("cecill-2.1", "cecill", "cecill(?: license)? {v}2 1"),
    ("cecill", "cecill", "cecill(?: free software)?(?: license)?"),
    ("cern-ohl-s-2.0", "cern open hardware licence", "cern open hardware licence {v}2 strongly reciprocal"),
    ("cern-ohl-w-2.0", "cern open hardware licence", "cern open hardware licence {v}2 weakly reciprocal"),
    ("cern-ohl-p-2.0", "cern open hardware licence", "cern open hardware licence {v}2 permissive"),
    ("cern-ohl", "cern open hardware licence", "cern open hardware licence"),
    ("clartistic", "clarified artistic license", "clarified artistic license"),
    ("cpal-1.0", "common public attribution license", "common public attribution license(?: {v}1(?: 0)?)?"),
    ("cpl-1.0", "common public license", "common public license(?: {v}1(?: 0)?)?"),
    ("cua-opl-1.0", "cua office public license", "cua office public license(?: {v}1(?: 0)?)?"),
    ("curl", "curl license", "curl license"),
    ("ecl-2.0", "educational community license", "educational community license {v}2(?: 0)?"),
    ("ecl-1.0", "educational community license", "educational community license(?: {v}1(?: 0)?)?"),
    ("efl-2.0", "eiffel forum license", "eiffel forum license(?: {v}2(?: 0)?)?"),
    ("elastic-2.0", "elastic license", "elastic license(?: {v}2(?: 0)?)?"),
    ("epl-1.0", "eclipse public license", "eclipse public license {v}1(?: 0)?"),
    ("epl-2.0", "eclipse public license", "eclipse public license {v}2(?: 0)?"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("etalab-2.0", "etalab", "etalab open license(?: {v}2(?: 0)?)?"),
    ("eudatagrid", "eu datagrid software license", "eu datagrid software license"),
    ("eupl-1.1", "european union public licen", "european union public licen[cs]e {v}1 1"),
    ("eupl-1.2", "european union public licen", "european union public licen[cs]e {v}1 2"),
    ("eupl", "european union public licen", "european union public licen[cs]e"),
    ("fair", "fair license", "fair license"),
    ("frameworx-1.0", "frameworx open license", "frameworx open license(?: {v}1(?: 0)?)?"),
    ("fsl-1.1", "functional source license", "functional source license(?: {v}1 1)?"),
    ("ftl", "freetype", "freetype (?:project )?license"),
    ("hippocratic-2.1", "hippocratic license", "hippocratic license(?: {v}2 1)?"),
    ("hpnd", "historical permission notice", "historical permission notice and disclaimer"),
    ("icu", "icu license", "icu license"),
    ("ijg", "independent jpeg group license", "independent jpeg group license"),
    ("imagemagick", "imagemagick license", "imagemagick license"),
    ("intel", "intel open source license", "intel open source license"),
    ("ipa", "ipa font license", "ipa font license"),
    ("ipl-1.0", "ibm public license", "ibm public license(?: {v}1(?: 0)?)?"),
    ("isc", "isc", "isc(?: style)? licen[cs]ed?"),
    ("json", "json license", "(?:the )?json license"),
    ("lal-1.3", "free art license", "free art license(?: {v}1 3)?"),
    ("liliq-r-1.1", "licence libre du québec", "licence libre du québec réciprocité"),
    ("liliq-p-1.1", "licence libre du québec", "licence libre du québec permissive"),
    ("llama-2", "llama 2 community license", "llama 2 community license(?: agreement)?"),
    ("llama-3", "llama 3", "llama 3(?: [123])? community license(?: agreement)?"),
    ("lpl-1.02", "lucent public license", "lucent public license(?: {v}1 02)?"),
    ("lppl-1.3c", "latex project public license", "latex project public license {v}1 3c"),
    ("lppl", "latex project public license", "latex project public license"),
    ("miros", "miros licen", "miros licen[cs]e"),
    ("mit-0", "mit", "mit(?: 0| no attribution)(?: license)?"),
    ("mit", "mit", "mit(?: x11| expat| style| open source)? licen[cs]ed?"),
    ("mit", "expat license", "expat license"),
    ("mit", "mit", "licensed under (?:the )?mit"),
    ("motosoto", "motosoto open source license", "motosoto open source license"),
    ("mpl-1.0", "mozilla public license", "mozilla public license {v}1 0"),
    ("mpl-1.1", "mozilla public license", "mozilla public license {v}1 1"),
    ("mpl-2.0", "mozilla public license", "mozilla public license {v}2(?: 0)?"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("ms-pl", "microsoft public license", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal license", "microsoft reciprocal license"),
    ("mulanpsl-2.0", "mulan permissive software license", "mulan permissive software license(?: {v}2)?"),
    ("multics", "multics license", "multics license"),
    ("nasa-1.3", "nasa open source agreement", "nasa open source agreement(?: {v}1 3)?"),
    ("naumen", "naumen public license", "naumen public license"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license"),
    ("ngpl", "nethack general public license", "nethack general public license"),
    ("nlod-2.0", "norwegian licence for open", "norwegian licence for open government data(?: nlod)?(?: {v}2(?: 0)?)?"),
    ("nokia", "nokia open source license", "nokia open source license"),
    ("nosl", "netizen open source license", "netizen open source license"),
    ("npl-1.1", "netscape public license", "netscape public license(?: {v}1 [01])?"),
    ("nposl-3.0", "non profit open software license", "non profit open software license(?: {v}3(?: 0)?)?"),
    ("ntp", "ntp license", "ntp license"),
    ("oclc-2.0", "oclc research public license", "oclc research public license(?: {v}2(?: 0)?)?"),
    ("odbl-1.0", "open database licen", "open database licen[cs]e(?: odbl)?(?: {v}1(?: 0)?)?"),
    ("odc-by-1.0", "open data commons attribution", "open data commons attribution license(?: {v}1(?: 0)?)?"),
    ("ofl-1.1", "open font license", "(?:sil )?open font license(?: {v}1 [01])?"),
    ("ogl-uk-3.0", "open government licen", "open government licen[cs]e {v}3(?: 0)?"),
    ("ogl-uk", "open government licen", "open government licen[cs]e"),
    ("oldap-2.8", "openldap public license", "openldap public license(?: {v}2 8)?"),
    ("openrail", "openrail", "openrail(?: m)?(?: license)?"),
    ("openrail", "open rail", "open rail(?: m)?(?: license)?"),
    ("openssl", "openssl license", "openssl license"),
    ("oset-pl-2.1", "oset", "oset (?:foundation )?public license(?: {v}2 1)?"),
    ("osl-3.0", "open software license", "open software license {v}3(?: 0)?"),
    ("osl", "open software license", "open software license"),
    ("parity", "parity public license", "parity public license"),
    ("pddl-1.0", "public domain dedication and licen", "public domain dedication and licen[cs]e(?: {v}1(?: 0)?)?"),
    ("php-3.01", "php license", "php license(?: {v}3 ?0?1?)?"),
    ("polyform-noncommercial", "polyform", "polyform noncommercial license"),
    ("polyform-small-business", "polyform", "polyform small business license"),
    ("polyform-shield", "polyform", "polyform shield license"),
    ("postgresql", "postgresql licen", "postgresql licen[cs]e"),
    ("python-2.0", "python", "python (?:software foundation )?license(?: {v}2)?"),
    ("qpl-1.0", "q public license", "q public license(?: {v}1 0)?"),
    ("rpl-1.5", "reciprocal public license", "reciprocal public license(?: {v}1 [15])?"),
    ("rpsl-1.0", "realnetworks public source license", "realnetworks public source license(?: {v}1 0)?"),
    ("rscpl", "ricoh source code public license", "ricoh source code public license"),
    ("ruby", "ruby license", "ruby license"),
    ("sendmail", "sendmail license", "sendmail license"),
    ("simpl-2.0", "simple public license", "simple public license(?: {v}2(?: 0)?)?"),
    ("sissl", "sun industry standards source", "sun industry standards source license"),
    ("sleepycat", "sleepycat", "sleepycat(?: public| software)? license"),
    ("spl-1.0", "sun public license", "sun public license(?: {v}1(?: 0)?)?"),
    ("sspl-1.0", "server side public license", "server side public license(?: {v}1(?: 0)?)?"),
    ("tcl", "tcl", "tcl(?: tk)? license"),
    ("ucl-1.0", "upstream compatibility license", "upstream compatibility license(?: {v}1(?: 0)?)?"),
    ("unicode", "unicode", "unicode (?:inc )?license(?: agreement)?"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive license", "universal permissive license(?: {v}1(?: 0)?)?"),
    ("vim", "vim license", "vim license"),
    ("vsl-1.0", "vovida software license", "vovida software license(?: {v}1(?: 0)?)?"),
    ("w3c", "w3c", "w3c (?:software )?(?:notice and )?license"),
    ("watcom-1.0", "sybase open watcom public license", "sybase open watcom public license(?: {v}1(?: 0)?)?"),
    ("wtfpl", "wtfpl", "wtfpl(?: {v}2)?"),
    ("x11", "x11 license", "x11 license"),
    ("xfree86-1.1", "xfree86 license", "xfree86 license(?: {v}1 1)?"),
    ("xnet", "x net license", "x net license"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]ed?"),
    ("zpl-2.1", "zope public license", "zope public license(?: {v}2 [01])?"),
]

# Notices that say what may be done without naming a licence.
NOTICES = [
    ("reserved", "rights reserved", "(?:some|no) rights reserved"),
    ("copyright", "copyright", "copyright (?:c |© )?(?:19|20)\\d\\d(?: (?:19|20)\\d\\d)?"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
    ("proprietary", "proprietary", "(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "unauthori", "unauthori[sz]ed (?:copying|use|reproduction|distribution)(?: \\S+){0,8} (?:is )?(?:strictly )?prohibited"),
    ("noncommercial", "commercial use", "(?:for )?non commercial use only"),
    ("noncommercial", "commercial use", "not for commercial use"),
    ("free-use", "free to use", "free to use (?:copy )?(?:modify )?and (?:re ?)?distribute"),
    ("attribution", "permission", "may be reproduced with permission"),
    ("no-reproduction", "may be reproduced", "no part of this (?:publication|book|work|document) may be reproduced"),
]

# Elements and versions of the Creative Commons licences.
_CC_ELEMENTS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(?:ative)?s?",
                "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike",
                "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?"}
_CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]

# Licences of the GNU project with their versions.
_GNU = {"gpl": ("general public licen[cs]e", ["3.0", "2.0", "1.0"]), "lgpl": ("(?:lesser|library) general public licen[cs]e", ["3.0", "2.1", "2.0"]),
        "agpl": ("affero general public licen[cs]e", ["3.0", "1.0"]), "gfdl": ("free documentation licen[cs]e", ["1.3", "1.2", "1.1"])}


def _digits(version: str) -> str:
    """``3.0`` as words; a last 0 may be missing."""
    whole, part = version.split(".")
    return f"{whole}(?: 0)?" if part == "0" else f"{whole} {part}"


def creative_commons() -> list[tuple[str, str, str]]:
    """Each combination of elements, with each version and with none, by its letters and by its name."""
    rules = []
    for elements, name in sorted(_CC_ELEMENTS.items(), key=lambda item: -len(item[0])):
        letters = elements.replace("-", " ")
        for version in [*_CC_VERSIONS, ""]:
            number = f" {{v}}{_digits(version)}" if version else ""
            label = "-".join(filter(None, ["cc", elements, version]))
            rules.append((label, f"cc {letters}", f"cc {letters}{number}"))
            rules.append((label, "attribution", f"(?:creative commons )?{name}{number}(?: international| unported| generic)(?: licen[cs]e)?"
                          if version else f"creative commons {name}(?: licen[cs]e)?"))
    return rules


def gnu() -> list[tuple[str, str, str]]:
    """Each GNU licence with each version, alone and "or later", and with none, by its name and by its letters."""
    rules = []
    for letters, (name, versions) in _GNU.items():
        for version in versions:
            number = _digits(version)
            rules += [(f"{letters}-{version}-or-later", letters, f"{letters} ?{{v}}{number} or later"),
                      (f"{letters}-{version}-or-later", "gnu", f"gnu {name} {{v}}{number} or (?:any )?later"),
                      (f"{letters}-{version}", letters, f"{letters} ?{{v}}{number}(?: only)?"),
                      (f"{letters}-{version}", "gnu", f"gnu {name} {{v}}{number}(?: only)?")]
        rules += [(letters, "gnu", f"gnu {name}"), (letters, letters, f"{letters}(?: licen[cs]ed?)?")]
    return rules


def tags(labels: list[str]) -> list[tuple[str, str, str]]:
    """The machine-readable line that names a licence by its label."""
    return [(label, "spdx license identifier", "spdx license identifier " + " ".join(label.replace("-", " ").replace(".", " ").split()))
            for label in labels]


def signatures() -> list[tuple[str, str, str, float]]:
    """All signatures in order: label, words that every match holds, expression, and how sure a match is (0 to 1)."""
    named = creative_commons() + gnu() + NAMES
    listed = sorted({label for label, _, _ in named}, key=lambda label: (-len(label), label))
    groups = [(tags(listed), 1.0), (TEXTS, 0.95), (named, 0.8), (NOTICES, 0.4)]
    return [(label, keyword, expression.replace("{v}", "(?:version |v ?)?"), sure)
            for rules, sure in groups for label, keyword, expression in rules]
