"""Default templates for the licence scanner: licence names and standard notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a licence. If ``verbatim``, it must match in full, word for word."""

    name: str
    label: str
    text: str
    verbatim: bool = False


def verbatim_template(text: str, label: str) -> LicenseTemplate:
    return LicenseTemplate(text, label, text, verbatim=True)


# The names of the four most common licence families.
COMMON_NAMES = (
    verbatim_template("gnu general public license", "gpl"),
    verbatim_template("apache license", "apache"),
    verbatim_template("cc by", "cc-by"),
    verbatim_template("mit license", "mit"),
)

# Additional licence names, and phrases that restrict reuse.
FURTHER_NAMES = (
    verbatim_template("gnu lesser general public license", "lgpl"),
    verbatim_template("gnu affero general public license", "agpl"),
    verbatim_template("mozilla public license", "mpl"),
    verbatim_template("cc by nc", "cc-by-nc"),
    verbatim_template("cc by nd", "cc-by-nd"),
    verbatim_template("cc by sa", "cc-by-sa"),
    verbatim_template("all rights reserved", "reserved"),
)

# The standard file header notices published with these licences.
NOTICES = (
    LicenseTemplate(
        "Apache-2.0 notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "BSD conditions",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    LicenseTemplate(
        "GPL notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "LGPL notice",
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "AGPL notice",
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "ISC grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MIT grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "MPL-2.0 notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "Unlicense grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*COMMON_NAMES, *FURTHER_NAMES, *NOTICES)
