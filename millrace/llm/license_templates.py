"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. A match must include every word in ``required``, such as the license name and version."""

    license: str
    text: str
    required: str = ""


def _gnu_templates(family: str, name: str, version: str) -> list[LicenseTemplate]:
    license_id = f"{family}-{float(version)}"
    required = f"{name} {version}"
    notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License "
        f"as published by the Free Software Foundation, either version {version} of the License"
    )
    return [
        LicenseTemplate(license_id, text, required)
        for text in (f"GNU {name} Public License, version {version}", notice)
    ]


def _creative_commons_templates(terms: str, version: str) -> list[LicenseTemplate]:
    term_names = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    names = [
        f"CC {terms} {version}",
        f"Creative Commons {'-'.join(map(term_names.get, terms.split('-')))} {version}",
    ]
    return [LicenseTemplate(f"CC-{terms}-{version}", name, name) for name in names]


# Names and opening clauses of public licenses, taken from the official license texts.
_NOTICES = [
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("MIT", "MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
    ),
    LicenseTemplate("Apache-2.0", "Apache License, Version 2.0", "Apache 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache",
    ),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer",
    ),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate("MPL-2.0", "Mozilla Public License, version 2.0", "Mozilla 2.0"),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0"),
    *_gnu_templates("GPL", "General", "2"),
    *_gnu_templates("GPL", "General", "3"),
    *_gnu_templates("LGPL", "Lesser General", "2.1"),
    *_gnu_templates("LGPL", "Lesser General", "3"),
    *_gnu_templates("AGPL", "Affero General", "3"),
    *(
        template
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for version in ("3.0", "4.0")
        for template in _creative_commons_templates(terms, version)
    ),
]
_SPDX_IDS = [
    "MIT",
    "Apache-2.0",
    "BSD",
    "ISC",
    "MPL-2.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-2.1",
    "LGPL-3.0",
    "AGPL-3.0",
]

TEMPLATES = (
    *_NOTICES,
    *(
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}", f"SPDX {name}")
        for name in _SPDX_IDS
    ),
)
