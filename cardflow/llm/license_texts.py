"""Words by which licences are known: short names, and the notices that go with a work."""

# Names that count wherever their words stand next to each other, and their labels.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Further short names. Each stands for its label in the same way.
OTHER_NAMES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "open software license": "osl",
    "artistic license": "artistic",
    "bsd license": "bsd",
    "isc license": "isc",
    "open database license": "odbl",
    "all rights reserved": "proprietary",
} | {
    f"{name} {version}": f"cc-{kind}"
    for kind, long in {
        "by": "attribution",
        "by-sa": "attribution sharealike",
        "by-nd": "attribution noderivatives",
        "by-nc": "attribution noncommercial",
        "by-nc-sa": "attribution noncommercial sharealike",
        "by-nc-nd": "attribution noncommercial noderivatives",
    }.items()
    for version in ("4.0", "3.0", "2.5", "2.0", "1.0")
    for name in (f"cc {kind}", f"creative commons {long}")
} | {"cc0 1.0": "cc0"}

# Notices: label, text, and the key phrases without which it is not that licence.
NOTICES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
     ["deal in the software without restriction"]),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
     ["apache license", "except in compliance with the license"]),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
     ["gnu general public license"]),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the
        terms of the GNU Lesser General Public License as published by the Free Software
        Foundation""", ["gnu lesser general public license"]),
    ("agpl", """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU Affero General Public License as published by the Free Software
        Foundation""", ["gnu affero general public license"]),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
     ["mozilla public license"]),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer""", ["source and binary forms", "with or without modification"]),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies""", ["for any purpose with or without fee"]),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no
        event will the authors be held liable for any damages arising from the use of this
        software. Permission is granted to anyone to use this software for any purpose, including
        commercial applications""", ["including commercial applications"]),
    ("bsl", """Permission is hereby granted, free of charge, to any person or organization obtaining
        a copy of the software and accompanying documentation covered by this license""",
     ["accompanying documentation covered by this license"]),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
     ["free and unencumbered software"]),
]
