"""Wording of common licences, with the parts that may vary marked.

``[[ ... ]]`` encloses wording that may be left out. ``<<n>>`` stands for up to n words of
any kind, such as a holder's name.
"""

#: Phrases that name a licence.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
"""

TEMPLATES = {
    "mit": """
[[Copyright <<20>>]]
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
copies or substantial portions of the Software.
""",
    "isc": """
Permission to use, copy, modify, [[and/or]] [[and]] distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
""",
    "bsd": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [[1.]] Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. [[[[3.]] Neither the name of <<12>> nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.]]
""" + _DISCLAIMER,
    "apache": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at [[http]] [[https]] www.apache.org/licenses/LICENSE-2.0
""",
    "gpl": """
is free software[[:]] you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation[[, either version <<2>> of the License, or (at your option) any later version]]
""",
}
