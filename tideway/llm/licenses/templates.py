"""Built-in license notice templates."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice and its label. ``verbatim`` templates require an exact phrase match."""

    label: str
    text: str
    verbatim: bool = False


# Three license names, followed by the standard notices and opening lines of public licenses.
TEMPLATES = (
    Template("mit", "MIT License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("gpl", "General Public License", verbatim=True),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction",
    ),
    Template("apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache", "http://www.apache.org/licenses/LICENSE-2.0"),
    Template(
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements",
    ),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template("epl", "Eclipse Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("reserved", "All rights reserved"),
)
