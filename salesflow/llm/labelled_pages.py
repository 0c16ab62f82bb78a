"""Labelled web pages for training the main-text model, built from a few invented parts.

``data-main`` is 1 on elements that hold the article and 0 on parts inside it that do not belong.
"""

from __future__ import annotations

from itertools import cycle, islice

_WORDS = ("river stone quiet market early light they walked along the old wall and spoke of nothing "
          "until evening came with rain over every roof in town").split()

# What surrounds an article. {s} is a short text, {l} a list of links, {t} a sentence.
AROUND = (
    "<nav><ul>{l}</ul></nav>", "<div class='menu main-menu'><ul>{l}</ul></div>", "<header><p>{s}</p></header>",
    "<div id='header' class='banner'><h1>{s}</h1>{s}</div>", "<div class='ad'>{t}</div>", "<div class='ads advert'><p>{t}</p></div>",
    "<div class='advertisement sponsored promo'>{t}</div>", "<aside><h3>{s}</h3><p>{t}</p></aside>",
    "<div class='sidebar widget'><h2>{s}</h2><p>{t}</p><ul>{l}</ul></div>", "<div class='cookie notice'><p>{t}</p></div>",
    "<div class='notice alert message'>{t}</div>", "<div class='consent popup modal overlay'><p>{t}</p></div>",
    "<form class='search'><p>{s}</p></form>", "<form class='login signup newsletter subscribe'><div>{t}</div></form>",
    "<section class='comments' id='comments'><h2>{s}</h2><div class='comment'><p>{t}</p></div><div class='comment'><p>{t}</p></div></section>",
    "<div id='comments'><ol class='comment-list'><li class='comment'><p>{t}</p></li></ol></div>",
    "<div class='related recommended'><h3>{s}</h3><ul>{l}</ul></div>", "<div class='share social'><ul>{l}</ul></div>",
    "<div class='breadcrumb breadcrumbs'>{s}</div>", "<div class='pagination pager'>{s}</div>",
    "<footer><p>{t}</p></footer>", "<footer>&copy; {t}</footer>", "<div class='footer copyright' id='footer'><p>{t}</p></div>",
)
# Articles: what encloses the text, and what the text is made of.
ARTICLES = (
    "<article data-main='1'>{b}</article>", "<main><article data-main='1' class='post'>{b}</article></main>",
    "<div class='content article' id='content'><div data-main='1' class='entry-content text'>{b}</div></div>",
    "<main data-main='1'>{b}</main>", "<div data-main='1' class='post-body story'>{b}</div>",
    "<article data-main='1'><header><h1>{s}</h1></header><section>{b}</section></article>",
    "<div id='main'><div data-main='1' class='article-body'>{b}</div></div>",
)
BODIES = (
    "<h1>{s}</h1><p>{t}</p><p>{t}</p><p>{t}</p>", "<h1>{s}</h1><p>{t}</p><h2>{s}</h2><ul><li>{t}</li><li>{t}</li></ul><p>{t}</p>",
    "<h2>{s}</h2><p>{t}</p><blockquote><p>{t}</p></blockquote><p>{s}</p>", "<h1>{s}</h1><p>{s}</p>",
    "<div><p>{t}</p><div>{t}</div></div><pre>{t}</pre>", "<p>{t}</p><table><tr><td>{s}</td><td>{s}</td></tr></table><p>{t}</p>",
    "<h1>{s}</h1><figure><figcaption>{s}</figcaption></figure><p>{t}</p><ol><li>{s}</li></ol><h3>{s}</h3><p>{t}</p>",
    "<h1>{s}</h1><p>{t}</p>{x}<p>{t}</p><p>{t}</p>", "<p>{t}</p><p>{t}</p>{x}", "<h1>{s}</h1>{x}<div><p>{t}</p></div>",
)


def labelled_pages(count: int = 140) -> list[str]:
    """``count`` pages that combine the parts above in turn."""
    words = cycle(_WORDS)

    def filled(part: str) -> str:
        for mark, size in (("{s}", 4), ("{t}", 22)):
            while mark in part:
                part = part.replace(mark, " ".join(islice(words, size)), 1)
        return part.replace("{l}", "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in islice(words, 5)))
    pages = []
    for i in range(count):
        around = [AROUND[(i * 7 + k * 5) % len(AROUND)] for k in range(5)]
        inside = AROUND[(i * 3 + 4) % len(AROUND)]
        inside = inside.replace(">", " data-main='0'>", 1)
        body = BODIES[i % len(BODIES)].replace("{x}", inside)
        article = ARTICLES[i % len(ARTICLES)].replace("{b}", body)
        pages.append("<html><body>" + filled("".join(around[:3]) + article + "".join(around[3:])) + "</body></html>")
    return pages
