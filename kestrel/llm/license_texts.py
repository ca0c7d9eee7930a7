"""License notices to look for: one-line notices, standard headers and full texts.

A name begins with the license's SPDX identifier.  Licenses that share most of
their words are told apart by short passages in which every few words differ;
where only the whole text is alike, its name lists both licenses.  A text that
cites another license by name and version, as that of MPL-2.0 does, holds both.
"""

from __future__ import annotations

from importlib.resources import files

LINES = {
    "Apache-2.0": ["under the Apache License, Version 2.0.", "under the Apache License 2.0.", "under the Apache 2.0 License."],
    "BSD-2-Clause": ["under the BSD 2-Clause License.", "under the 2-Clause BSD License.", "under the Simplified BSD License."],
    "BSD-3-Clause": ["under the BSD 3-Clause License.", "under the 3-Clause BSD License.", "under the New BSD License."],
    "CC0-1.0": ["under CC0 1.0 Universal license.", "under the CC0 1.0 Universal"],
    "MPL-2.0": ["under the Mozilla Public License 2.0.", "under the Mozilla Public License, version 2.0.", "under the Mozilla Public License, v. 2.0."],
    **{name: [f"{verb} under the {name} License." for verb in ("released", "licensed", "distributed", "available", "published", "provided")]
       + [f"the terms of the {name} License."] for name in ("MIT", "ISC")},
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
GNU = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"),
       "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
PASSAGES = {
    "AGPL-3.0 title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "BSD opening": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "BSD-2-Clause conditions": "provided with the distribution. THIS SOFTWARE IS PROVIDED",
    "BSD-3-Clause conditions": "may be used to endorse or promote products derived from this software without specific prior written permission.",
    "GPL-2.0 title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June",
    "ISC grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LGPL-2.1 title": "LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
}
TEXTS = {"Apache-2.0": "", "CC-BY-SA-4.0": " or CC-BY-4.0", "CC0-1.0": "", "GPL-2.0": "", "GPL-3.0": " or AGPL-3.0", "LGPL-2.1": " or LGPL-2.0",
         "LGPL-3.0": "", "MPL-2.0": ""}


def license_notices() -> dict[str, str]:
    """All notices by name."""
    lines = {name: list(notices) for name, notices in LINES.items()}
    for short, long in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            lines[f"CC-{short}-{version}"] = [f"Licensed under CC {short} {version}.", f"under a Creative Commons {long} {version} {scope} License.",
                                              f"under the Creative Commons {long} {version}"]
    notices = dict(PASSAGES)
    for name, (kind, version) in GNU.items():
        title = f"GNU {kind} Public License"
        lines[name] = [f"the {title}{then} {number}." for then, number in ((", version", version), (" version", version), ("", f"v{version}"))]
        start = f"under the terms of the {title} as published by the Free Software Foundation"
        for mark, end in ((",", ""), (";", ", semicolon")):
            notices[f"{name} header{end}"] = f"{start}{mark} either version {version} of the License, or"
            notices[f"{name} only header{end}"] = f"{start}{mark} version {version} of the License."
    for name, known in lines.items():
        notices |= {f"{name} line {i}" if i > 1 else name: notice for i, notice in enumerate(known, 1)}
    folder = files("kestrel.llm") / "licenses"
    return notices | {f"{name}{others} text": (folder / f"{name}.txt").read_text("utf-8") for name, others in TEXTS.items()}
