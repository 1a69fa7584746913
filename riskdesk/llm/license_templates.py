"""Text templates for common licenses and the notices that reference them."""

from dataclasses import dataclass

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED, RESERVED = "restricted", "reserved"

# Ordered from least to most restrictive.
CATEGORIES = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED)


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice, with its SPDX identifier and category."""

    license: str
    category: str
    text: str


# SPDX identifier, category and the license names used in one-line notices.
_NAMED_LICENSES = (
    ("Unlicense", PUBLIC_DOMAIN, "the Unlicense"),
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal", "Creative Commons Zero"),
    ("MIT", PERMISSIVE, "the MIT License"),
    ("ISC", PERMISSIVE, "the ISC License"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    (
        "Apache-2.0",
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", COPYLEFT, "the Eclipse Public License, Version 2.0"),
)
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", PERMISSIVE, "Attribution"),
    ("BY-SA", COPYLEFT, "Attribution-ShareAlike"),
    ("BY-ND", RESTRICTED, "Attribution-NoDerivatives"),
    ("BY-NC", RESTRICTED, "Attribution-NonCommercial"),
    ("BY-NC-SA", RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
)

# Grants and conditions from the official license texts, excluding the disclaimers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_3 = f"""{_BSD_2}
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""


def _build_standard_templates() -> tuple[LicenseTemplate, ...]:
    named_licenses = list(_NAMED_LICENSES)
    named_licenses += [
        (spdx, COPYLEFT, f"the {name}, version {version}")
        for spdx, name, version in _GNU
    ]
    named_licenses += [
        (
            f"CC-{code}-{version}",
            category,
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
        )
        for code, category, name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ]
    templates = [
        LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
        LicenseTemplate("MIT", PERMISSIVE, _MIT),
        LicenseTemplate("ISC", PERMISSIVE, _ISC),
        LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_2),
        LicenseTemplate("BSD-3-Clause", PERMISSIVE, _BSD_3),
        LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE),
        LicenseTemplate("MPL-2.0", COPYLEFT, _MOZILLA),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", RESERVED, "All rights reserved."
        ),
    ]
    for spdx, name, version in _GNU:
        notice = _GNU_NOTICE.format(name=name, version=version)
        templates.append(LicenseTemplate(f"{spdx}-or-later", COPYLEFT, notice))
    for spdx, category, *names in named_licenses:
        short_notices = [
            f"SPDX-License-Identifier: {spdx}",
            *(f"under {name}" for name in names),
        ]
        templates += [LicenseTemplate(spdx, category, text) for text in short_notices]
    return tuple(templates)


TEMPLATES = _build_standard_templates()
