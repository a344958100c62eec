"""Text templates for licence detection."""

import re

from pyspark.sql import DataFrame, SparkSession

from skyloom.functions.sql import literal

# Maps each SPDX identifier to the licence names used in one-line notices.
NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
)

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {0} as published by the Free Software Foundation, either version {1} of the
License, or (at your option) any later version. This program is distributed in the hope that it
will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# The standard file header or grant clause of each licence.
HEADERS = {
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License.
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either
        in source code form or as a compiled binary, for any purpose, commercial or non-commercial,
        and by any means.""",
}

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

# The full texts of licences that have no title and share the same opening paragraph.
FULL_TEXTS = {
    name: f"{HEADERS[name]}\n\n{_BSD_DISCLAIMER}"
    for name in ("BSD-2-Clause", "BSD-3-Clause")
}

# Titles from the full texts of other licences. The title is the main difference between versions.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "Artistic-2.0": "The Artistic License 2.0",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Licence names without a version get their own identifiers to avoid guessing one.
UNVERSIONED = {
    "LicenseRef-Apache": ("the Apache License",),
    "LicenseRef-Artistic": ("the Artistic License",),
    "LicenseRef-GPL": ("the GNU General Public License",),
    "LicenseRef-LGPL": ("the GNU Lesser General Public License",),
    "LicenseRef-MPL": ("the Mozilla Public License",),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# Used when a notice names a known licence family but its version or variant has no template.
UNKNOWN = "LicenseRef-Unknown"
# Fallback tiers in priority order. These often appear alongside more specific notices, so each
# applies only when there is no higher-priority match.
FALLBACKS = ((UNKNOWN,), tuple(UNVERSIONED), (ALL_RIGHTS_RESERVED,))

# Keywords that identify the licence in a title, SPDX tag or one-line notice.
LICENCE_NAME_PATTERN = (
    r"\b(?:apache|artistic|boost|bsd|bsl|cc0?|creative commons|eclipse|epl|gfdl|gnu"
    r"|[al]?gpl(?:v\d)?|general public|isc|mit|mozilla|mpl|rights reserved|unlicense)\b"
)
# Qualifiers that distinguish licence variants, such as NonCommercial or NoDerivatives.
QUALIFIER_PATTERNS = (
    r"\b(nc\b|non.?commercial)",
    r"\b(nd\b|no.?deriv)",
    r"\b(sa\b|share.?alike)",
    r"\b(affero|agpl)",
    r"\b(lesser|library general|lgpl)",
)
# Captures a version or clause count without a trailing ".0". Does not match the day in a date.
VERSION_PATTERN = (
    r"(?<![\d.])(\d(?:\.[1-9]\d*)?)(?:\.0)?(?!\.?\d)"
    r"(?! (?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]* \d{4})"
)


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of header, title, notice and SPDX tag templates for common licences.

    The columns are `licence`, `text` and `names`. `names` holds the licence keywords in the text,
    or null if the template is long enough to identify the licence on its own.
    """
    short_templates = [(ALL_RIGHTS_RESERVED, "All rights reserved"), *TITLES.items()]
    short_templates += [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES | TITLES
    ]
    for licence, names in (NAMES | UNVERSIONED).items():
        short_templates += [
            (licence, template.format(name))
            for name in names
            for template in NOTICE_TEMPLATES
        ]

    def build_names_sql(text: str) -> str:
        return f"array({', '.join(map(literal, re.findall(LICENCE_NAME_PATTERN, text.lower())))})"

    rows = [(licence, text, build_names_sql(text)) for licence, text in short_templates]
    rows += [
        (licence, text, "null")
        for licence, text in [*HEADERS.items(), *FULL_TEXTS.items()]
    ]
    values = ", ".join(
        f"({literal(name)}, {literal(text)}, {names})" for name, text, names in rows
    )
    return spark.sql(
        f"select * from values {values} as templates(licence, text, names)"
    )


def read_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read one template per `<licence>.txt` file, such as the SPDX licence list's full texts."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        r"regexp_replace(_metadata.file_name, '\\.txt$', '') as licence",
        "value as text",
    )
