"""Templates for common public licence notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from riskframe.llm.kernels.notices import Template

# Grant clauses of permissive licences, and the recommended Apache licence header.
_GRANTS = (
    Template(
        "MIT",
        "sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    Template(
        "ISC",
        "fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "Unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ),
    Template(
        "Apache-2.0",
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
)

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

# SPDX identifier, the qualifier before "General Public License", and version.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
_GNU_NOTICE_VARIANTS = (
    "Licensed under the GNU {kind} General Public License, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
    "General Public License as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version.",
)

# The abbreviation and full name of each Creative Commons licence.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

TEMPLATES = (
    *_GRANTS,
    Template("BSD-2-Clause", "Redistributions", _BSD_TWO_CLAUSES),
    Template(
        "BSD-3-Clause",
        "Redistributions endorse",
        f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
    ),
    Template("MIT", "under MIT", "Released under the MIT License."),
    Template(
        "Apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0."
    ),
    Template(
        "MPL-2.0",
        "Mozilla 2",
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("CC0-1.0", "CC0", "Dedicated to the public domain under CC0 1.0."),
    Template("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
    *(
        Template(
            license_id,
            f"GNU {kind} {version}",
            notice.format(kind=kind, version=version),
        )
        for license_id, kind, version in _GNU_LICENSES
        for notice in _GNU_NOTICE_VARIANTS
    ),
    *(
        Template(f"CC-{abbreviation}-4.0", f"{name} 4", f"Licensed under {wording}.")
        for abbreviation, full_name in _CREATIVE_COMMONS_LICENSES
        for name, wording in (
            (f"CC {abbreviation}", f"CC {abbreviation} 4.0"),
            (full_name, f"a Creative Commons {full_name} 4.0 International License"),
        )
    ),
)
