"""Labelled pages from which the main-text model is trained.

The pages are made up.  They show the usual layouts of news sites, blogs,
forums and manuals.  ``data-main`` says whether an element and what it holds
is main text (1) or not (0).
"""

import re

LABEL = "data-main"

_LINKS = "".join(f'<li><a href="/{n}">{n} pages</a></li>' for n in ("first", "other", "last"))
_LONG = "It goes on as articles do, with a clause here, another there, and a point in the end."
_TEXT = "<h2>A heading</h2><p>Some prose with <a href='/x'>a link</a>, <b>bold</b> and <em>stressed</em> words. " + _LONG + "</p><p>" + _LONG + "</p><p>" + _LONG * 4 + "</p><p>More <i>prose</i> <span>follows</span> here.<br>And here.</p><ul><li>an item</li><li>one more</li></ul><blockquote><p>Quoted words.</p></blockquote><pre><code>some code</code></pre><figure><img src='i'><figcaption>A caption.</figcaption></figure><table><tr><th>a</th><td>b</td></tr></table><section><h3>Part</h3><p>Words of a part.</p></section><div><p>Words in a box.</p></div><div><div><div><div><p>Words in many boxes.</p></div></div></div></div><ol><li>first</li></ol><dl><dt>term</dt><dd>meaning</dd></dl>"

#: Containers of main text: tag and attributes.
_MAIN = [
    ("div", ""), ("section", ""), ("article", ""), ("article", 'class="post"'), ("main", ""), ("main", 'id="main" role="main"'), ("div", 'class="article content"'),
    ("article", 'class="message"'), ("div", 'class="page-body"'), ("article", 'class="story widget"'), ("div", 'id="content"'), ("div", 'class="post entry"'), ("div", 'class="entry-content"'), ("div", 'class="article-body story text"'), ("section", 'class="content body"'),
]
#: Surroundings, in the page or inside the container.
_AROUND = [
    ("nav", "", f"<ul>{_LINKS}</ul>"), ("nav", 'class="menu breadcrumb"', f"<ul>{_LINKS}</ul>"), ("header", 'class="site-header banner"', "<p>Name of the site</p>"),
    ("footer", "", "<p>&copy; the owners. All rights.</p>"), ("footer", 'class="footer"', f"<ul>{_LINKS}</ul><div>Contact</div>"),
    ("aside", 'class="sidebar"', "<h3>Read too</h3><p>Teaser words.</p>"), ("aside", "", f"<ul>{_LINKS}</ul>"),
    ("div", 'class="ad"', "Buy this now."), ("div", 'class="ads advert advertisement sponsored promo banner"', "<p>Buy this now.</p>"),
    ("div", 'class="cookie notice consent gdpr popup modal"', "<p>We use cookies.</p><button>Fine</button>"), ("div", 'class="notice"', "<p>We changed our terms.</p>"),
    ("div", 'class="menu navigation navbar nav"', f"<ul>{_LINKS}</ul>"), ("div", 'id="sidebar" class="widget related recommended"', f"<h3>More</h3><ul>{_LINKS}</ul>"),
    ("div", 'id="footer" class="copyright"', "<p>All rights.</p>"), ("div", 'id="header" class="masthead topbar"', "<p>Name of the site</p>"),
    ("form", 'class="search subscribe newsletter signup login"', "<p>Your address</p><label>Name</label><input>"), ("form", "", "<div>Your words</div><label>Name</label>"),
    ("section", 'id="comments" class="comments"', "<h3>Comments</h3><div class='comment'><p>I liked it.</p></div><article class='comment reply'><p>So did I.</p></article>"),
    ("section", 'class="comments"', "<p>Well said.</p><p>So true.</p>"), ("section", 'class="related newsletter"', "<h3>More</h3><p>Read this too.</p>"),
    ("div", 'class="comments discussion responses disqus"', "<ul><li class='comment'><p>Nice words.</p></li></ul>"), ("div", 'class="share social tools toolbar"', f"<ul>{_LINKS}</ul>"),
    ("div", 'class="alert warning message announcement"', "<p>The site closes at night.</p>"), ("ul", 'class="pagination tags pager"', _LINKS),
]


def _made() -> list[str]:
    around = [f'<{t} {a} data-main="0">{inside}</{t}>' for t, a, inside in _AROUND]
    pages = []
    for i, (tag, names) in enumerate(_MAIN):
        for j in range(0, len(around), 3):
            before, within, after = (around[(i + j + k) % len(around)] for k in range(3))
            main = f'<{tag} {names} data-main="1"><h1>The title</h1>{_TEXT}{within}</{tag}>'
            pages.append(f'<html><head><title>t</title></head><body>{before}<div class="wrapper page container">{main}{after}</div></body></html>')
    # Pages whose prose lies in the body itself.
    prose = re.sub(r"<(h2|p|ul|blockquote|pre|figure|table|section|div|ol|dl)>", r'<\1 data-main="1">', _TEXT)
    for j in range(0, len(around), 4):
        pages.append(f"<html><body>{around[j - 1]}{prose}{around[j]}</body></html>")
    return pages


PAGES = _made()
