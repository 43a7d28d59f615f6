"""Templates for common license notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """One form of a license notice. A match may differ slightly, but must contain all ``required`` phrases."""

    license: str
    wording: str
    required: tuple[str, ...] = ()


# License names used in one-line notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["Unlicense"],
}
_GNU_FAMILY = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_FAMILY = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]

# Standard grants and file headers. Warranty disclaimers are omitted because many licenses share them.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""


def standard_templates() -> list[Template]:
    """Return full notices, one-line notices and SPDX tags for common licenses, plus "All rights reserved"."""
    aliases_by_id = dict(_LICENSE_NAMES)
    templates = [
        Template(
            "All-Rights-Reserved", "All rights reserved.", ("All rights reserved",)
        ),
        Template("MIT", _MIT),
        Template("ISC", _ISC),
        Template("BSD-2-Clause", _BSD),
        Template(
            "BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", ("endorse or promote",)
        ),
        Template("Apache-2.0", _APACHE, ("Apache License, Version 2.0",)),
        Template("MPL-2.0", _MOZILLA, ("Mozilla Public License, v. 2.0",)),
        Template("Unlicense", _UNLICENSE),
    ]
    for short_name, (name, versions) in _GNU_FAMILY.items():
        for version in versions:
            aliases_by_id[f"{short_name}-{version}"] = [
                f"{name}, version {version}",
                f"{short_name} {version}",
            ]
            templates.append(
                Template(
                    f"{short_name}-{version}",
                    _GNU.format(name=name, version=version),
                    (name, version),
                )
            )
    for terms in _CC_FAMILY:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in _CC_VERSIONS:
            aliases_by_id[f"CC-{terms}-{version}"] = [
                f"CC {terms} {version}",
                f"Creative Commons {full_name} {version}",
            ]
    for spdx_id, aliases in aliases_by_id.items():
        templates.append(
            Template(
                spdx_id,
                f"SPDX-License-Identifier: {spdx_id}",
                (f"Identifier: {spdx_id}",),
            )
        )
        templates += [
            Template(spdx_id, f"Licensed under {name}", ("under", name))
            for name in aliases
        ]
    return templates
