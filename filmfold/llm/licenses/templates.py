"""Licence text and notice templates to match documents against."""

from __future__ import annotations

from importlib.resources import files
from pathlib import Path
from typing import NamedTuple

# Phrases that precede the licence name in a one-line notice.
NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
# Licence names as they appear in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
}
# Creative Commons abbreviations mapped to their full names.
COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


class Template(NamedTuple):
    """A reference text for a licence. A licence can have multiple templates."""

    license: str
    text: str


def standard_templates() -> list[Template]:
    """Return the full texts of short licences, file headers of long ones, and one-line notices."""
    names_by_id = LICENSE_NAMES | {
        f"CC-{abbreviation}-4.0": [
            f"CC {abbreviation} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        ]
        for abbreviation, full_name in COMMONS_TERMS.items()
    }
    notices = [
        Template(spdx_id, f"{opening} {name}.")
        for spdx_id, names in names_by_id.items()
        for name in names
        for opening in NOTICE_OPENINGS
    ]
    spdx_tags = [
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in names_by_id
    ]
    rights_reserved = Template(ALL_RIGHTS_RESERVED, "All rights reserved.")
    return [*read_templates(), *notices, *spdx_tags, rights_reserved]


def read_templates(folder: str | None = None) -> list[Template]:
    """Load a template from each ``<licence>.txt`` in ``folder``, defaulting to the bundled texts."""
    entries = (Path(folder) if folder else files(__package__) / "texts").iterdir()
    return sorted(
        Template(entry.name.removesuffix(".txt"), entry.read_text(encoding="utf-8"))
        for entry in entries
        if entry.name.endswith(".txt")
    )
