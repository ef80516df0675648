"""Standard notice texts for common licenses, by SPDX identifier."""

import re
from collections.abc import Iterator
from itertools import product

_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CREATIVE_COMMONS = "BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"

# Spelling variants of each term across Creative Commons license versions.
_SPELLINGS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": [
        "NoDerivatives",
        "NoDerivs",
        "No-Derivatives",
        "No-Derivs",
        "No Derivative Works",
    ],
    "SA": ["ShareAlike", "Share Alike"],
}

# Words that distinguish similar licenses: versions, restrictions and family names.
DISTINGUISHING_WORDS_PATTERN = (
    r"([al]?gpl|cc)?v?\d+|nc|nd|sa|(non)?commercial|(no)?deriv\w*|(share)?alike"
    "|lesser|library|affero|[al]?gpl|apache|boost|mit|mozilla"
)

_OTHER_NOTICES = [
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    (
        "LicenseRef-BSD-family",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("LicenseRef-unread-tag", "SPDX-License-Identifier"),
]

# Additional licenses that are detected only by their SPDX tags.
_SPDX_ONLY_LICENSES = (
    "0BSD BSD-2-Clause BSD-3-Clause EPL-1.0 EPL-2.0 LGPL-2.0 MIT-0 MPL-1.1 Zlib".split()
)

_SPDX_LICENSE_PATTERN = r"[ \t(]*+([\w.-]*\w)\+?(?:[ \t]+WITH[ \t]+[\w.-]+)?"
_FIRST_SPDX_LICENSE_RE = re.compile(
    rf"SPDX-License-Identifier[ \t]*:{_SPDX_LICENSE_PATTERN}", re.IGNORECASE
)
_NEXT_SPDX_LICENSE_RE = re.compile(
    rf"[ \t)]+(?:OR|AND)\b{_SPDX_LICENSE_PATTERN}", re.IGNORECASE
)


def standard_notices() -> list[tuple[str, str]]:
    """Return a ``(license_id, notice_text)`` pair for each variant of each standard notice."""
    notices = list(_OTHER_NOTICES)
    for family, (title, versions) in _GNU_FAMILIES.items():
        for version in versions:
            license_id = f"{family}-{float(version)}"
            version_clause = f"as published by the Free Software Foundation, either version {version}"
            notices.append((license_id, f"the terms of the {title} {version_clause}"))
            for short_name in (f"{family}v{version}", f"the {family}v{version}"):
                notices.append((license_id, f"licensed under {short_name}"))
            for alias, version_prefix in product(
                (title, f"GNU {family}", family), ("version ", "v")
            ):
                notices.append(
                    (
                        license_id,
                        f"licensed under the {alias} {version_prefix}{version}",
                    )
                )
    for code, version in product(
        _CREATIVE_COMMONS, ("1.0", "2.0", "2.5", "3.0", "4.0")
    ):
        license_id = f"CC-{code}-{version}"
        notices.append((license_id, f"Licensed under CC {code} {version}"))
        for terms in map("-".join, product(*map(_SPELLINGS.get, code.split("-")))):
            notices.append(
                (license_id, f"licensed under a Creative Commons {terms} {version}")
            )
    license_ids = {
        name for name, _ in notices if not name.startswith("LicenseRef-")
    }.union(_SPDX_ONLY_LICENSES)
    return notices + [
        (name, f"SPDX-License-Identifier: {name}") for name in sorted(license_ids)
    ]


def parse_spdx_tag(text: str, start: int) -> Iterator[tuple[str, int, int]]:
    """Yield ``(license_id, start, stop)`` for each license in the SPDX tag at ``start``."""
    match = _FIRST_SPDX_LICENSE_RE.match(text, start)
    while match:
        yield re.sub("(?i)-(only|or-later)$", "", match[1]), start, match.end()
        if match := _NEXT_SPDX_LICENSE_RE.match(text, match.end()):
            start = match.start(1)
