"""Ordered signatures of licenses, over text whose words are lower-case and joined by single spaces."""

from __future__ import annotations

#: label | keyword that every match contains | how the license is called | full, if the name says enough
#: without the word license next to it (most of these contain it); the more specific ones come first.
NAMES = """
agpl-3.0 | affero | (gnu )?affero general public license (version |v)?3( 0)?( or later| only)? | full
agpl | affero | (gnu )?affero (general public license|gpl) | full
agpl | agpl | agpl( v?[13]( 0)?)?( or later| only)?
lgpl-3.0 | lesser | (gnu )?lesser general public license (version |v)?3( 0)?( or later| only)? | full
lgpl-2.1 | lesser | (gnu )?lesser general public license (version |v)?2 1( or later| only)? | full
lgpl | lesser | (gnu )?lesser (general public license|gpl) | full
lgpl-2.0 | library | (gnu )?library general public license( (version |v)?2( 0)?)? | full
lgpl | lgpl | lgpl( v?[23]( [01])?)?( or later| only)?
gpl-3.0 | general | (gnu )?general public license (version |v)?3( 0)?( or later| only)? | full
gpl-2.0 | general | (gnu )?general public license (version |v)?2( 0)?( or later| only)? | full
gpl-1.0 | general | (gnu )?general public license (version |v)?1( 0)?( or later| only)? | full
gpl | general | (gnu )?general public license | full
gpl-3.0 | gpl | (gnu )?gpl (version |v)?3( 0)?( or later| only)?
gpl-2.0 | gpl | (gnu )?gpl (version |v)?2( 0)?( or later| only)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | gplv2 | gplv2
gpl | gpl | (gnu )?gpl
gfdl | documentation | (gnu )?free documentation license( (version |v)?1 [123])? | full
apache-2.0 | apache | apache (software )?license (version |v)?2( 0)? | full
apache-1.1 | apache | apache (software )?license (version |v)?1 1 | full
apache-1.0 | apache | apache (software )?license (version |v)?1 0 | full
apache-2.0 | apache | apache (software )?(license )?(version |v)?2( 0)?
apache-1.1 | apache | apache (software )?(license )?(version |v)?1 1
apache-1.0 | apache | apache (software )?(license )?(version |v)?1 0
apache | apache | apache( software)?
mit-0 | attribution | mit no attribution
mit | mit | mit( expat| x11)?
mit | expat | expat
x11 | x11 | x11
bsd-4-clause | bsd | (original|old|4 clause) bsd|bsd (4 clause|original|old)
bsd-3-clause | bsd | (new|revised|modified|3 clause) bsd|bsd (3 clause|new|revised|modified)
bsd-2-clause | bsd | (simplified|freebsd|2 clause) bsd|bsd (2 clause|simplified)
bsd-2-clause | freebsd | freebsd
0bsd | clause | (zero|0) clause bsd|bsd (zero|0) clause
0bsd | 0bsd | 0bsd
bsd | bsd | bsd( style)?
isc | isc | isc
isc | internet | internet (systems|software) consortium
mpl-2.0 | mozilla | mozilla public license (version |v)?2( 0)? | full
mpl-1.1 | mozilla | mozilla public license (version |v)?1 1 | full
mpl | mozilla | mozilla public license | full
mpl | mpl | mpl( v?[12]( [01])?)?
epl-2.0 | eclipse | eclipse public license (version |v)?2( 0)? | full
epl-1.0 | eclipse | eclipse public license (version |v)?1( 0)? | full
epl | eclipse | eclipse (public|distribution) license | full
epl | epl | epl( v?[12]( 0)?)?
cddl | cddl | cddl( 1 [01])?
cddl | distribution | common development and distribution license | full
cpl | common | common public license( 1 0)? | full
eupl | eupl | eupl( v?1 [12])?
eupl | european | european union public licen[cs]e( v?1 [12])? | full
osl | open | open software license( (version |v)?[123] [01])? | full
afl | academic | academic free license( (version |v)?[123] [01])? | full
artistic-2.0 | artistic | artistic license 2( 0)? | full
artistic | artistic | artistic
bsl-1.0 | boost | boost( software)?( license)?( 1 0)?
busl-1.1 | business | business source license( 1 1)? | full
sspl-1.0 | server | server side public license( (version )?1)? | full
elastic-2.0 | elastic | elastic license( 2( 0)?)? | full
unlicense | unlicense | (the )?unlicense | full
wtfpl | wtfpl | wtfpl
zlib | zlib | zlib( libpng)?
libpng | libpng | libpng( 2 0)?
python-2.0 | python | python software foundation|psf|python( 2 0)?
php | php | php( 3 01?)?
postgresql | postgresql | postgresql
openssl | openssl | openssl
ofl-1.1 | font | (sil )?open font license( 1 1)? | full
odbl | odbl | odbl( 1 0)?
odbl | database | open (data commons )?(open )?database license( 1 0)? | full
pddl | dedication | (open data commons )?public domain dedication and license | full
odc-by | attribution | open data commons attribution license | full
cecill | cecill | cecill( [bc])?( [12]( [01])?)?
ms-pl | microsoft | microsoft public license | full
ms-rl | microsoft | microsoft reciprocal license | full
ncsa | ncsa | (university of illinois )?ncsa( open source)?
upl-1.0 | universal | universal permissive license( 1 0)? | full
vim | vim | vim
ruby | ruby | ruby
qpl | public | q public license( 1 0)? | full
cc0-1.0 | cc0 | cc0( 1 0)?( universal)? | full
cc-by-nc-nd | noncommercial | creative commons attribution non ?commercial no ?deriv(ative)?s?( [1-4] [05])?( international| unported)? | full
cc-by-nc-sa | noncommercial | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)? | full
cc-by-nc | noncommercial | creative commons attribution non ?commercial( [1-4] [05])?( international| unported)? | full
cc-by-nd | creative | creative commons attribution no ?deriv(ative)?s?( [1-4] [05])?( international| unported)? | full
cc-by-sa | creative | creative commons attribution share ?alike( [1-4] [05])?( international| unported)? | full
cc-by | creative | creative commons attribution( [1-4] [05])?( international| unported)? | full
cc-by-nc-nd | cc | cc by nc nd( [1-4] [05])? | full
cc-by-nc-sa | cc | cc by nc sa( [1-4] [05])? | full
cc-by-nc | cc | cc by nc( [1-4] [05])? | full
cc-by-nd | cc | cc by nd( [1-4] [05])? | full
cc-by-sa | cc | cc by sa( [1-4] [05])? | full
cc-by | cc | cc by( [1-4] [05])? | full
"""

#: Sentences of license texts and notices: label | keyword | signature | certainty.
SENTENCES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software | 1.0
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted | 1.0
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display | 1.0
bsd-3-clause | endorse | neither the name of .{1,120}? may be used to endorse or promote products | 1.0
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted | 0.95
apache-2.0 | compliance | you may not use this file except in compliance with the license | 0.95
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license | 1.0
gpl | verbatim | everyone is permitted to copy and distribute verbatim copies of this license document | 1.0
lgpl | lesser | you can redistribute it and or modify it under the terms of the gnu lesser general public license | 1.0
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license | 1.0
unlicense | unencumbered | this is free and unencumbered software released into the public domain | 1.0
wtfpl | fuck | do what the fuck you want to public license | 1.0
zlib | altered | altered source versions must be plainly marked as such | 1.0
bsl-1.0 | boost | distributed under the boost software license | 1.0
public-domain | domain | (released|placed|dedicated) (in|into|to) the public domain | 0.9
public-domain | domain | public domain | 0.6
proprietary | reserved | copyright .{1,80}? all rights reserved | 0.7
proprietary | reserved | all rights reserved | 0.6
proprietary | confidential | (proprietary and confidential|confidential and proprietary) | 0.9
proprietary | permission | (may|must) not be (copied|reproduced|redistributed)( or \\w+)? without (prior |express )?(written )?permission | 0.8
creative-commons | creative | creative commons | 0.6
"""

#: What stands between words: any run of ASCII characters but digits and letters, line ends too.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: A document without any of these (in any case) matches no rule.
EVIDENCE = (
    f"licen[cs]e|spdx|copyright|gpl|public{BETWEEN}domain|rights{BETWEEN}reserved|creative{BETWEEN}commons|hereby|redistribution|proprietary"
    f"|altered|advertising|endorse|cc0|(?<![a-z])cc{BETWEEN}by|permission"
)


def license_rules() -> list[dict]:
    """All rules in order of priority: sentences of full texts, stated licenses, then mere names.

    Every name gives three rules: an identifier tag, a statement that something
    is licensed under it, and the name alone if it is full, or else next to the
    word license.
    """
    def split(text: str) -> list[list[str]]:
        return [[x.strip() for x in line.split(" | ")] for line in text.strip().splitlines()]

    rules = [(label, word, text, float(sure)) for label, word, text, sure in split(SENTENCES) if float(sure) > 0.7]
    listed = split(NAMES)
    names = [x[:3] for x in listed]
    rules += [(label, word, f"spdx license identifier ({name})", 1.0) for label, word, name in names]
    rules += [(label, word, f"licen[cs]ed under (the )?(terms of )?(the )?({name})( licen[cs]e)?", 0.95) for label, word, name in names]
    for label, word, name, *full in listed:
        rules.append((label, word, f"(the )?({name})" if full else f"(the )?({name}) licen[cs]e|licen[cs]e ({name})", 0.8))
    rules += [(label, word, text, float(sure)) for label, word, text, sure in split(SENTENCES) if float(sure) <= 0.7]
    return [
        {"priority": i, "label": label, "keyword": f" {word}", "pattern": f"(?<= )({text})(?= )", "certainty": sure}
        for i, (label, word, text, sure) in enumerate(rules)
    ]
