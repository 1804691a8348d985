"""Text templates used to detect common licences."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a licence or licence notice.

    Attributes:
        license: The SPDX identifier.
        category: The reuse category, such as permissive or copyleft.
        text: The text to match, ignoring case and punctuation.
        key_words: Words that must all match, because they distinguish it from similar licences.
    """

    license: str
    category: str
    text: str
    key_words: str


# Standard licence texts and file headers.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.
"""
_BSD = """
    All rights reserved. Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at. Unless required
    by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
    or implied. See the License for the specific language governing permissions and limitations
    under the License.
"""
_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version.
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# GNU licences as (abbreviation, name qualifier, versions).
_GNU_LICENSES = (
    ("GPL", "", ("2", "3")),
    ("LGPL", "Lesser", ("2.1", "3")),
    ("AGPL", "Affero", ("3",)),
)

# Creative Commons variants, versions, and the full name of each abbreviated term.
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _license_templates(
    spdx_id: str, category: str, *variants: tuple[str, str]
) -> Iterator[LicenseTemplate]:
    """Yield a template for the licence's SPDX tag and for each (text, keywords) variant."""
    for text, keywords in (
        (f"SPDX-License-Identifier: {spdx_id}", f"SPDX {spdx_id}"),
        *variants,
    ):
        yield LicenseTemplate(spdx_id, category, text, keywords)


def _gnu_templates() -> Iterator[LicenseTemplate]:
    for abbreviation, qualifier, versions in _GNU_LICENSES:
        name = f"GNU {qualifier} General Public License"
        for version in versions:
            keywords = f"GNU {qualifier} {version}"
            yield from _license_templates(
                f"{abbreviation}-{float(version)}",
                "copyleft",
                (f"{name}, version {version}", keywords),
                (_GNU.format(name=name, version=version), keywords),
            )


def _creative_commons_templates() -> Iterator[LicenseTemplate]:
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        category = {"BY": "permissive", "BY-SA": "copyleft"}.get(variant, "restricted")
        for version in _CC_VERSIONS:
            long_name = (
                terms.replace("NoDerivatives", "NoDerivs")
                if version == "3.0"
                else terms
            )
            names = (
                f"CC {variant} {version}",
                f"Creative Commons {long_name} {version}",
            )
            yield from _license_templates(
                f"CC-{variant}-{version}", category, *zip(names, names)
            )


TEMPLATES = (
    *_license_templates(
        "MIT", "permissive", ("under the MIT License", "MIT"), (_MIT, "sublicense")
    ),
    *_license_templates(
        "ISC", "permissive", ("under the ISC License", "ISC"), (_ISC, "fee")
    ),
    *_license_templates(
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License", "BSD 2"),
        (_BSD, "binary"),
    ),
    *_license_templates(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License", "BSD 3"),
        (_BSD + _BSD_THIRD_CLAUSE, "binary endorse"),
    ),
    *_license_templates(
        "Apache-2.0",
        "permissive",
        ("Apache License, Version 2.0", "Apache 2"),
        (_APACHE, "Apache"),
    ),
    *_license_templates(
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License, Version 2.0", "Mozilla 2"),
        (_MOZILLA, "Mozilla 2"),
    ),
    *_gnu_templates(),
    *_creative_commons_templates(),
    *_license_templates("CC0-1.0", "public-domain", ("CC0 1.0", "CC0")),
    *_license_templates("Unlicense", "public-domain", (_UNLICENSE, "unencumbered")),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "All rights reserved",
        "reserved",
    ),
)
