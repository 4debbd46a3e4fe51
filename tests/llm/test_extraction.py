"""Main text of pages of known make; all pages are made up for the test."""

import random
import time

from shopfloor.llm import extraction

SCHEMA = "page_id bigint, url string, html string, text string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(n))


def page(rng, marked):
    title, parts = words(rng, 4), [words(rng, rng.choice([1, 8, 60, 120])) for _ in range(rng.randint(3, 9))]
    container = "article" if marked else "div"
    html = f"""<!DOCTYPE html><html lang=en><head><title>{title}</title><style>p{{}}</style></head><body>
    <header class="site"><h2>{words(rng, 3)}</h2></header><nav><ul>{''.join(f'<li><a href="/{i}">{words(rng, 2)}</a></li>' for i in range(9))}</ul></nav>
    <!-- <p>{words(rng, 50)}</p> --><div class="top ad-box">{words(rng, 12)}<div>{words(rng, 3)}</div></div>
    <{container}><h1>{title}</h1>{''.join(f'<p>{p}</p>' for p in parts)}<script>if (a < b) "</p>{words(rng, 9)}"</script></{container}>
    <section id='comments'><p>{words(rng, 200)}</p></section><aside>{words(rng, 30)}</aside><form>{words(rng, 9)}</form><footer>&copy; {words(rng, 14)}</footer></body></html>"""
    return html, " ".join([title, *parts])


def test_articles_are_found_whether_marked_or_not(spark):
    rng = random.Random(4)
    made = [page(rng, marked=i % 3 > 0) for i in range(120)]
    pages = spark.createDataFrame([(i, "u", html, "x") for i, (html, _) in enumerate(made)], SCHEMA)
    got = {r.page_id: r.main for r in extraction.extract_pages(pages, "main").collect()}
    assert {i: text for i, (_, text) in enumerate(made)} == got


def test_text_is_decoded_and_spaced():
    html = "<article><h1>A &amp; B</h1><p>one <b>t</b>wo&nbsp;\n three<br>four<p>1 < 2 &lt;p&gt; &#233;</article"
    costs = dict.fromkeys("article h1 p b br".split(), 0.1)
    assert extraction.main_text(html, costs) == "A & B one two three four 1 < 2 <p> é"
    assert extraction.main_text("", {}) == extraction.main_text("<p></p><script>x y z", {}) == ""


def test_odd_pages(spark):
    rows = [(None, None, None, None), (1, "u", "", "x"), (1, "u", "just words", "x"), (2, "u", "<p>" * 5000 + "deep", "x")]
    got = extraction.extract_pages(spark.createDataFrame(rows, SCHEMA), "main")
    assert sorted(r.main for r in got.collect()) == ["", "", "deep", "just words"]
    assert extraction.extract_pages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_wrappers_with_misleading_names_keep_their_text():
    rng = random.Random(5)
    costs = dict.fromkeys("article section div h1 h2 p".split(), 0.1)
    text, more = words(rng, 80), words(rng, 30)
    menu = f"<nav>{''.join(f'<a>{words(rng, 3)}</a>' for _ in range(90))}</nav>"
    for begin, end in [
        ('<div id="page" class="no-sidebar"><article>', "</article></div>"),
        ('<div class="sidebar"><article>', "</article></div>"),
        ('<div class="content has-sidebar">', "</div>"),
        ('<div class="page-widget">', "</div>"),
        ('<div class="widget">', "</div>"),
    ]:
        html = f'{menu}{begin}<p>{text}</p><div class="ad">Buy</div><p>{more}</p>{end}<div class="ad-box">Buy now</div>'
        assert extraction.main_text(html, costs) == f"{text} {more}"
    html = f'<article><p>{text}</p><section id="related-work"><h2>Related</h2><p>{more}</p></section><div class="related">Next</div></article>'
    assert extraction.main_text(html, costs) == f"{text} Related {more}"


def test_left_out_elements_without_end_tags_end_where_browsers_end_them():
    rng = random.Random(6)
    costs = dict.fromkeys("article section div h1 h2 p ul li table tr td span".split(), 0.1)
    text, long_menu = words(rng, 40), words(rng, 90)
    for before in [
        '<p class="ad">Buy',
        '<p class="ad"><span>Buy',
        '<ul><li class="menu">Home</ul>',
        f'<ul><li class="menu"><a>{long_menu}</a><ul><li>One<li>Two</ul></ul>',
        '<table><tr><td class="menu">Home<tr><td class="ad"><p>Buy</table>',
        '<div><span class="ad">Buy</div>',
    ]:
        for rest in (f"<p>{text}", f"<p>{text}<p class=ad>Buy now<h1>Other</h1>"):
            got = extraction.main_text(f"<article>{before}{rest}</article>", costs)
            assert got == text + (" Other" if "Other" in rest else "")
    assert extraction.main_text(f'<ul><li class="menu">Home<li>{text}</ul>', costs) == text
    assert extraction.main_text(f"<head><title>Name</title><p>{text}", costs) == text


def test_forms_lose_controls_but_not_prose():
    rng = random.Random(7)
    costs = dict.fromkeys("article form div h1 p label input select option".split(), 0.1)
    text, more = words(rng, 60), words(rng, 30)
    controls = f"<label>Your name <input></label><select>{'<option>Land' * 200}</select><button>Send</button>"
    for begin, end in [("<article>", "</article>"), ("<div>", "</div>")]:
        assert extraction.main_text(f"<form>{controls}{begin}<p>{text}</p><p>Yes.</p>{end}</form>", costs) == f"{text} Yes."
    assert extraction.main_text(f"<article><p>{text}</p><form><p>{more}</p>{controls}</form></article>", costs) == f"{text} {more}"
    assert extraction.main_text(f"<article><p>{text}</p><form><p>Get our letter</p>{controls}</form><p>{more}</p></article>", costs) == f"{text} {more}"


def test_formulas_and_objects_are_text():
    html = "<article><p>So <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></math> holds.</p><object data=a.svg><p>A drawing</p></object></article>"
    assert extraction.main_text(html, dict.fromkeys("article p object".split(), 0.1)) == "So x = 1 2 holds. A drawing"


def test_comments_and_teasers_marked_up_as_articles_are_left_out():
    rng = random.Random(8)
    costs = dict.fromkeys("article main section div aside h1 h2 p ol li".split(), 0.1)
    text, other = words(rng, 60), words(rng, 150)
    post, nested = f"<h1>Title</h1><p>{text}</p>", f"<article><p>{other}</p></article>" * 3
    for html in [
        f'<article>{post}</article><section id="comments">{nested}</section>',
        f'<article>{post}<section id="comments">{nested}</section></article>',
        f'<article>{post}<div class="comments-area">{nested}</div></article>',
        f'<main>{post}<section id="comments">{nested}</section></main>',
        f'<main><article>{post}</article><section class="comments">{nested}</section></main>',
        f'<div class="page-widget"><article>{post}</article><div id="comments">{nested}</div></div>',
        f"<aside>{nested}</aside><article>{post}</article>",
        f"<aside>{nested}</aside><main>{post}</main>",
        f'<main><div class="content-widget"><article>{post}</article></div></main><div class="related">{nested}</div>',
        f'<div>{post}</div><div class="comment-list"><p>{other}</p><p>{other}</p></div>',
        f'<div><h2>Title</h2><p>{text}</p></div><ol class="comment-list"><li>{other}<li>{other}</ol>',
        f'<div class="post comments-open">{post}</div><div class="comment-list"><p>{other}</p></div>',
    ]:
        assert extraction.main_text(html, costs) == f"Title {text}", html[:80]


def test_comments_of_program_code_are_text():
    html = '<article><p>Run this:</p><pre>x = 1 <span class="token comment"># one</span></pre></article>'
    assert extraction.main_text(html, dict.fromkeys("article p pre span".split(), 0.1)) == "Run this: x = 1 # one"


def test_broken_markup_takes_time_in_proportion_to_its_length():
    # Made-up pages of a megabyte each, whose tags, quotes, comments or elements never end.
    for part in ['<a "', "<svg ", "<", "<!", "<a", "<script>", "<!--", '<a ">" ', "<a '\"", "</a '"]:
        begin = time.process_time()
        extraction.main_text("<p>Words first</p>" + part * (1_000_000 // len(part)), {})
        assert time.process_time() - begin < 10, part
    assert extraction.main_text('<p>One</p><a title="x>two</a><p>three', dict.fromkeys("pa", 0.1)) == "One two three"


def test_tag_costs_do_not_depend_on_the_order_of_pages(spark):
    rng = random.Random(9)
    rows = [(i, "u", page(rng, marked=True)[0], "x") for i in range(60)]
    learned = [extraction.learn_costs(spark.createDataFrame(part, SCHEMA).repartition(n), 20) for part, n in ((rows, 3), (rows[::-1], 7))]
    assert learned[0] == learned[1] and learned[0]["p"] < learned[0]["nav"]
