"""Texts by which works name their license, as templates for the search.

The words between braces name the license and its version. They have to stand in a
text as they are, in one piece, or the text speaks of another license; around them
words may differ.
"""

from __future__ import annotations

from itertools import product

_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GFDL-1.1": ("GNU Free Documentation License", "1.1"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
}
_GNU_DATES = {
    "GPL-1.0": "February 1989",
    "GPL-2.0": "June 1991",
    "LGPL-2.0": "June 1991",
    "LGPL-2.1": "February 1999",
    "AGPL-3.0": "19 November 2007",
    "GFDL-1.1": "March 2000",
    "GFDL-1.2": "November 2002",
    "GFDL-1.3": "3 November 2008",
}
_UNDER = "under the", "under the terms of the"
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _notices() -> dict[str, list[str]]:
    """One-sentence notices."""
    found = {
        "Apache-1.1": ["Licensed under the {Apache Software License, Version 1.1}."],
        "Apache-2.0": ["Licensed under the {Apache License, Version 2.0}."],
        "BSD-3-Clause": ["Use of this source code is governed by a {BSD-style license} that can be found in the LICENSE file."],
        "MIT": [
            "Released under the {MIT License}.",
            "Use of this source code is governed by an {MIT-style license} that can be found in the LICENSE file.",
        ],
        "MPL-1.1": ["The contents of this file are subject to the {Mozilla Public License Version 1.1}."],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
        "all rights reserved": ["{All rights reserved}."],
    }
    for name, (title, version) in _GNU.items():
        found[name] = [f"This work is licensed under the {{{title}}}, {{version {version}}}."]
    for (short, title), version in product(_CREATIVE_COMMONS.items(), ("4.0", "3.0", "2.5", "2.0")):
        kind = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
        found[f"CC-{short}-{version}"] = [
            f"Licensed under {{CC {short} {version}}}.",
            f"This work is licensed under a {{Creative Commons {title} {version}}} {kind} License.",
        ]
    return found


def _headers_and_titles() -> dict[str, list[str]]:
    """File headers, and titles and defining sentences of long licenses, which tell of the whole text or a part of it."""
    under = {
        "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
        "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
        "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
        "ISC": ["ISC License"],
        "MIT": ["MIT License"],
        "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    }
    found = {name: [f"{{{begin} {title}}}" for begin, title in product(_UNDER, titles)] for name, titles in under.items()}
    found["Apache-2.0"].append("{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/")
    found["MPL-2.0"].append('{Mozilla Public License Version 2.0} 1. Definitions 1.1. "Contributor" means each individual or legal entity')
    found["MPL-1.1"] = ['{Mozilla Public License Version 1.1} 1. Definitions. 1.0.1. "Commercial Use" means distribution']
    found["CC0-1.0"] = ["{CC0 1.0 Universal}"]
    header = "is free software: you can redistribute it and/or modify it under the terms of the {%s} as published by the Free Software Foundation, either {version %s}"
    for name, (title, version) in _GNU.items():
        found[name] = [
            header % (title, version),
            f"{{{title} Version {version}, {_GNU_DATES.get(name, '29 June 2007')}}}",
            f'{{"This License" refers to version {version} of the {title}}}',
        ]
        for begin in _UNDER:
            found[name] += [f"{{{begin} {title}}}, {{version {version}}}", f"{{{begin} {title} v{version}}}"]
            if name != "LGPL-2.0":  # its short name begins that of 2.1
                short = name.split("-")[0]
                found[name] += [f"{{{begin} {gnu}{short}{v}{version}}}" for gnu, v in product(("", "GNU "), ("v", " v", " version "))]
    found["LGPL-2.0"].append(header % ("GNU Lesser General Public License", "2 of the License"))
    for short, title in _CREATIVE_COMMONS.items():
        found[f"CC-{short}-4.0"] = [f"the terms and conditions of this {{Creative Commons {title} 4.0 International Public License}}"]
    return found


_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: %s Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. %s Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided """
_BSD_NAMES = """ of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""


def _full_texts() -> dict[str, list[str]]:
    """What short licenses grant and ask for, whole; their disclaimers are alike and tell nothing."""
    return {
        "MIT": [
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation
            the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
            to permit persons to whom the Software is furnished to do so, subject to the following conditions: The {above
            copyright notice and this permission notice} shall be included in all copies or substantial portions of the
            Software."""
        ],
        "BSD-2-Clause": [_BSD % marks + "{with the distribution. This software is provided} by" for marks in (("1.", "2."), ("", ""))],
        "BSD-3-Clause": [
            _BSD % ("1.", "2.") + "{with the distribution. 3. Neither the name}" + _BSD_NAMES,
            _BSD % ("", "") + "{with the distribution. Neither the name}" + _BSD_NAMES,
        ],
        "BSD-4-Clause": [
            _BSD % ("1.", "2.") + "with the distribution. 3. {All advertising materials mentioning features} or use of this software must "
            "display the following acknowledgement"
        ],
        "ISC": [
            """Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee is hereby
            granted, provided that} the above copyright notice and this permission notice appear in all copies."""
        ],
        "Unlicense": ["{This is free and unencumbered software released into the public domain}."],
    }


def _all_templates() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for part in (_notices(), _headers_and_titles(), _full_texts()):
        for name, texts in part.items():
            found.setdefault(name, []).extend(texts)
    for name, texts in found.items():
        if name != "all rights reserved":
            texts.append(f"{{SPDX-License-Identifier: {name}}}")
    return found


TEMPLATES = _all_templates()
