"""Extract the main text of web pages by inferring the template shared by each host's pages.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). An element's role
is its path in the page. A token is either an element's tag pair in a role or the text (``wording``) in
that role. Tokens that a template emits together have equal counts on every page, so tokens with the
same occurrence vector form an equivalence class. A class is valid if it is frequent, has a consistent
token order and nests within a single parent class. The valid classes make up the template. Their text
is boilerplate, and the gaps between their tags are slots. The slot with most of the host's prose holds
the article. Templates nested in that slot, such as adverts and reply lists, are excluded. A host may
have many layouts, each of which is evaluated against its own pages.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from zonetag.llm.batches import iter_texts
from zonetag.llm.frames import Batches, with_small_arrow_batches, sanitize_text
from zonetag.llm.markup import CONTAINER_TAGS, Element, Page
from zonetag.operators.columns import to_named_columns
from zonetag.operators.lookup import Lookup
from zonetag.session import materialize

_HOST_EXPR = r"nullif(lower(regexp_extract(url, r'^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)')), '')"
_ROLE_TYPE = pa.struct(
    {
        "role": pa.int64(),
        "parent": pa.int64(),
        "uses": pa.int32(),
        "prose": pa.int64(),
        "wording": pa.int64(),
    }
)
_ROLES_TYPE = (
    "array<struct<role bigint, parent bigint, uses int, prose bigint, wording bigint>>"
)
_TEMPLATE_SCHEMA = (
    "host string, slots array<bigint>, prose array<double>, boilerplate array<bigint>,"
    " roles array<bigint>, support array<bigint>"
)

_REGION_TAGS = CONTAINER_TAGS | {"form"}
_TITLE_TAGS = ("h1", "h2")
_HEADING_TAGS = (*_TITLE_TAGS, "h3", "h4", "h5", "h6")

# Minimum fraction of a class's pages that must have its tokens in the same order.
_MIN_ORDERED_FRACTION = 0.9
# Weight multipliers for prose in repeated records (e.g. comments, teasers) and for prose next to a title.
_RECORD_FACTOR = 0.2
_TITLE_FACTOR = 4
# A region is the article itself, not a wrapper, if its own paragraphs hold at least this fraction of its prose.
_OWN_PROSE_FRACTION = 0.2
_MAX_BYLINE_LENGTH = 60


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's full ``html``, one line per block.

    ``templates`` may come from an earlier ``infer_templates`` call; by default they are inferred from
    ``pages``. A page without a template (e.g. its host has few pages or its ``url`` is null) is scored on
    its own prose. Elements marked up as menus, adverts, comments and the like are always excluded.

    Null or empty ``html`` yields an empty string. Duplicate rows and null ids are preserved. If two
    regions tie on weight, both are kept. Other columns are ignored.
    """
    templates = infer_templates(pages) if templates is None else templates
    with_template = Lookup.measured(templates).join(
        _with_host(pages), ["host"], how="left", identity=["page_id", "url"]
    )
    return with_template.mapInArrow(
        _extract_article_batches, "page_id bigint, url string, text string"
    )


def infer_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Return one row per ``host``: ``slots`` and their mean ``prose``, ``boilerplate``, ``roles`` and their ``support``.

    All pages are used, after deduplication. A token is frequent if it occurs on at least ``min_pages``
    pages, regardless of the host's page count. Pages are only combined through partial aggregation, so a
    host may have any number of them. Its row grows with the number of frequent roles in its layouts,
    each of which has at most one text hash.
    """
    page_roles = _with_host(pages).where("host IS NOT NULL").select("host", "html")
    page_roles = page_roles.mapInArrow(
        _extract_page_roles, f"host string, page bigint, roles {_ROLES_TYPE}"
    )
    page_roles = materialize(
        page_roles.groupBy("host", "page").agg(F.max("roles").alias("roles"))
    )
    occurrences = (
        page_roles.selectExpr("host", "page", "posexplode(roles) AS (position, own)")
        .selectExpr(
            "host",
            "page",
            "position",
            "own.uses",
            "own.prose",
            "stack(2, own.role, own.parent, false, own.wording, own.role, true) AS (token, parent, is_wording)",
        )
        .where("token IS NOT NULL")
    )

    # XOR of the entry hashes is order-independent, so no task has to collect a full occurrence vector.
    token_stats = occurrences.groupBy("host", "token", "parent", "is_wording").agg(
        *to_named_columns(
            class_id="bit_xor(xxhash64(page, uses))",
            support="count(*)",
            repeats="max(uses) > 1",
            prose="sum(prose)",
        )
    )
    frequent_tokens = Lookup.measured(token_stats.where(f"support >= {min_pages}"))

    class_members = frequent_tokens.join(
        occurrences.select("host", "page", "position", "token"), ["host", "token"]
    )
    token_orders = class_members.groupBy("host", "class_id", "page").agg(
        *to_named_columns(
            order_id="xxhash64(array_sort(collect_list(struct(position, token))).token)"
        )
    )
    ordered_classes = (
        token_orders.groupBy("host", "class_id", "order_id")
        .count()
        .groupBy("host", "class_id")
        .agg(
            *to_named_columns(
                is_ordered=f"max(count) >= {_MIN_ORDERED_FRACTION} * sum(count)"
            )
        )
        .where("is_ordered")
    )
    class_tokens = frequent_tokens.rows.join(
        ordered_classes, ["host", "class_id"], "left_semi"
    )
    role_tokens = class_tokens.where("NOT is_wording")
    # Text in a different class from its role varies between pages, so it is data rather than boilerplate.
    role_keys = frequent_tokens.rows.where("NOT is_wording").selectExpr(
        "host", "class_id", "token AS parent"
    )
    text_tokens = class_tokens.where("is_wording").join(
        role_keys, ["host", "class_id", "parent"], "left_semi"
    )
    return (
        role_tokens.unionByName(text_tokens)
        .groupBy("host")
        .applyInArrow(lambda tokens: _build_template(tokens), _TEMPLATE_SCHEMA)
    )


def _with_host(pages: DataFrame) -> DataFrame:
    df = with_small_arrow_batches(pages).select(
        col("page_id").cast("bigint"), col("url").cast("string"), sanitize_text("html")
    )
    return df.toDF("page_id", "url", "html").withColumn("host", expr(_HOST_EXPR))


def _hash_role_texts(page: Page) -> dict[int, int]:
    """Map each role that has text to a hash of the role and its distinct texts, ignoring menus, adverts, etc."""
    texts_by_role = defaultdict(dict)
    for element, text in page.blocks:
        if not element.is_furniture:
            texts_by_role[element.role][text] = None
    return {
        role: xxhash.xxh3_64_intdigest("\n".join(texts).encode(), role) >> 1
        for role, texts in texts_by_role.items()
    }


def _extract_page_roles(pages: Batches) -> Batches:
    """Yield each page's roles in order of first occurrence, keyed by a hash of the page's text."""
    for batch in pages:
        page_hashes, page_roles = [], []
        for page in map(Page.parse, iter_texts(batch["html"])):
            text_hashes, roles = _hash_role_texts(page), {}
            for element in page.elements:
                parent = element.parent.role if element.parent else None
                *_, count, prose, _ = roles.get(element.role, (0, 0, None))
                roles[element.role] = (
                    element.role,
                    parent,
                    count + 1,
                    prose + element.prose,
                    text_hashes.get(element.role),
                )
            page_hashes.append(sum(text_hashes.values()) % 2**63)
            page_roles.append(list(roles.values()))
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": page_hashes,
                "roles": pa.array(page_roles, pa.list_(_ROLE_TYPE)),
            }
        )


def _build_template(tokens: pa.Table) -> pa.Table:
    """Build one host's template by nesting its ordered classes top-down, then weighting the slots bottom-up."""
    tokens_by_parent = defaultdict(list)
    for token in tokens.sort_by("token").to_pylist():
        tokens_by_parent[token["parent"]].append(token)

    # A class's parent is the class it is first reached from. Tokens that imply a second parent are treated as data.
    valid_tokens = list(tokens_by_parent[None])
    parent_classes = {}
    boilerplate = []
    for parent in valid_tokens:
        parent_classes.setdefault(parent["class_id"], None)
        for token in tokens_by_parent[parent["token"]]:
            if token["is_wording"]:
                boilerplate.append(token)
            elif parent["class_id"] in (
                token["class_id"],
                parent_classes.setdefault(token["class_id"], parent["class_id"]),
            ):
                valid_tokens.append(token)

    boilerplate_roles = {token["parent"] for token in boilerplate}
    class_sizes = Counter(token["class_id"] for token in valid_tokens)
    tokens_by_role = {token["token"]: token for token in valid_tokens}
    child_prose = Counter()
    child_weights = Counter()
    slots = {}
    for token in reversed(valid_tokens):
        role = token["token"]
        parent = tokens_by_role.get(token["parent"])
        weight = child_weights[role] + (
            0 if role in boilerplate_roles else token["prose"] - child_prose[role]
        )
        if not token["repeats"]:
            slots[role] = weight / token["support"]
        elif class_sizes[token["class_id"]] > 1 and not parent["repeats"]:
            weight *= _RECORD_FACTOR
        child_prose[token["parent"]] += token["prose"]
        child_weights[token["parent"]] += weight
    int_list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "host": tokens["host"][:1],
            "slots": pa.array([list(slots)], int_list_type),
            "prose": pa.array([list(slots.values())], pa.list_(pa.float64())),
            "boilerplate": pa.array(
                [[token["token"] for token in boilerplate]], int_list_type
            ),
            "roles": pa.array([list(tokens_by_role)], int_list_type),
            "support": pa.array(
                [[token["support"] for token in tokens_by_role.values()]], int_list_type
            ),
        }
    )


@dataclass(frozen=True)
class Template:
    """A host's template: mean prose length per non-repeating slot, boilerplate hashes and page count per role."""

    prose: dict[int, float] = field(default_factory=dict)
    boilerplate: frozenset[int] = frozenset()
    support: dict[int, int] = field(default_factory=dict)

    def article(self, page: Page) -> str:
        """Return the text of the page's main slot, including the heading and lead directly before it."""
        static_roles = {
            role
            for role, text_hash in _hash_role_texts(page).items()
            if text_hash in self.boilerplate
        }
        boilerplate_roles, regions = self._layout(page, static_roles)
        main, intro = regions[-1], []
        for outer, inner in itertools.pairwise(regions):
            preceding = [
                child
                for child in outer.children[: outer.children.index(inner)]
                if child.role not in boilerplate_roles
            ]
            from_heading = itertools.dropwhile(
                lambda child: child.tag not in _TITLE_TAGS, preceding
            )
            intro = [
                child for child in from_heading if child.tag not in CONTAINER_TAGS
            ] or intro

        selected = {main}
        if not main.holds_title:
            preceding = page.elements[: page.elements.index(main)]
            titles = [
                node
                for node in preceding
                if node.tag == "h1"
                and node.prose
                and node.role not in boilerplate_roles
            ]
            has_heading = any(child.tag in _TITLE_TAGS for child in main.children[:1])
            selected.update(intro or ([] if has_heading else titles[-1:]))
        list_elements = set()
        for element in page.elements:
            if element.parent in selected:
                selected.add(element)
                if element.parent in list_elements or _is_link_or_record_list(
                    element, boilerplate_roles
                ):
                    list_elements.add(element)
        if any(node.tag == "p" and node.prose for node in selected - list_elements):
            selected -= list_elements
        content = {
            node
            for node in selected
            if not node.is_furniture
            and (node.tag == "h1" or node.role not in boilerplate_roles)
        }
        return "\n".join(text for element, text in page.blocks if element in content)

    def _layout(
        self, page: Page, static_roles: set[int]
    ) -> tuple[set[int], list[Element]]:
        """Return the boilerplate roles of the page's layout and the path of regions to its main slot.

        Near-duplicates of an article also share text, in roles that no other article uses. Text therefore
        only counts as boilerplate if it appears on most pages of the layout, defined as the pages that
        have the role holding this page's variable text.
        """

        def get_majority_roles(element: Element) -> set[int]:
            return {
                role
                for role in static_roles
                if 2 * self.support[role] > _lookup_nearest_role(self.support, element)
            }

        host_wide_roles = get_majority_roles(page.elements[0])
        default_regions = self._regions(page, host_wide_roles, static_roles)
        if host_wide_roles == static_roles:
            return host_wide_roles, default_regions
        main = self._regions(page, static_roles, static_roles)[-1]
        # Pages that differ only in a byline, or only outside their marked-up article, do not form a layout.
        candidate = (
            default_regions[-1]
            if _has_article_markup(default_regions[-1])
            and not _has_article_markup(main)
            else main
        )
        if (
            min(
                _lookup_nearest_role(self.prose, main),
                _lookup_nearest_role(self.prose, candidate),
            )
            <= _MAX_BYLINE_LENGTH
        ):
            return host_wide_roles, default_regions

        subtree_by_role, variable_prose = {}, Counter()
        for element in page.elements:
            if element is main or (
                element.parent and element.parent.role in subtree_by_role
            ):
                subtree_by_role[element.role] = element
                variable_prose[element.role] += _direct_prose_length(
                    element, static_roles
                )
        boilerplate_roles = get_majority_roles(
            subtree_by_role[max(variable_prose, key=variable_prose.get)]
        )
        # Layouts may share the host's article slot and differ only in the wrapper around it.
        is_shared_slot = 2 * _lookup_nearest_role(
            self.prose, main
        ) > _lookup_nearest_role(self.prose, page.elements[0])
        wrapper_roles = (
            static_roles - subtree_by_role.keys() if is_shared_slot else set()
        )
        return boilerplate_roles, self._regions(
            page, boilerplate_roles | wrapper_roles, static_roles
        )

    def _regions(
        self, page: Page, boilerplate_roles: set[int], static_roles: set[int]
    ) -> list[Element]:
        """Return the path from the page root through the dominant region at each level."""
        weights = self._weights(page, boilerplate_roles, static_roles)
        regions = page.elements[:1]
        while inner := _find_dominant_region(regions[-1], weights, boilerplate_roles):
            regions.append(inner)
        return regions

    def _weights(
        self, page: Page, boilerplate_roles: set[int], static_roles: set[int]
    ) -> dict[Element, float]:
        """Weight each element by its role's mean prose length, falling back to its prose length on this page."""
        role_counts = Counter(element.role for element in page.elements)
        weights = {}
        duplicate_prose = Counter()
        for element in reversed(page.elements):
            # The means exclude all static text, so add back text that is only shared by near-duplicates.
            if element.role in static_roles:
                duplicate_prose[element] += _direct_prose_length(
                    element, boilerplate_roles
                )
            duplicate_prose[element.parent] += duplicate_prose[element]
            if element.role in self.prose:
                weight = self.prose[element.role] + duplicate_prose[element]
            else:
                weight = _direct_prose_length(element, boilerplate_roles) + sum(
                    weights[child] for child in element.children
                )
                if (
                    element.children
                    and role_counts[element.role]
                    > 1
                    == role_counts[element.parent.role]
                    and not element.holds_title
                ):
                    weight *= _RECORD_FACTOR
            weights[element] = 0 if element.is_furniture else weight
        return weights


def _lookup_nearest_role(values_by_role: dict[int, float], element: Element) -> float:
    """Return the value for the element's role, falling back to the nearest ancestor that has one."""
    while element.parent and element.role not in values_by_role:
        element = element.parent
    return values_by_role.get(element.role, 0)


def _has_article_markup(region: Element) -> bool:
    return region.holds_title or region.tag in ("article", "main")


def _direct_prose_length(element: Element, boilerplate_roles: set[int]) -> int:
    return (
        0
        if element.role in boilerplate_roles
        else element.prose - sum(child.prose for child in element.children)
    )


def _is_link_or_record_list(region: Element, boilerplate_roles: set[int]) -> bool:
    """Return whether a region has no body text, only links under a boilerplate caption or a list of records."""
    if (
        region.tag not in ("div", "section")
        or region.holds_title
        or _direct_prose_length(region, boilerplate_roles)
    ):
        return False
    has_form = any(child.tag == "form" for child in region.children)
    has_caption = has_form or any(
        node.role in boilerplate_roles for node in (region, *region.children)
    )
    prose_children = [
        child
        for child in region.children
        if child.prose and child.role not in boilerplate_roles
    ]
    # A heading that introduces neither records nor a form belongs to the article.
    items = [child for child in prose_children if child.tag not in _HEADING_TAGS] or (
        [] if has_form else prose_children
    )
    if (
        len(items) == 1
        and not _is_record(items[0])
        and not _direct_prose_length(items[0], set())
    ):
        items = [child for child in items[0].children if child.prose]
    return (has_caption or len(items) > 1) and all(map(_is_record, items))


def _is_record(element: Element) -> bool:
    """Return whether the element is a short byline (not a heading or plain paragraph) followed by text."""
    if element.tag not in ("div", "li", "article") or not any(
        child.tag in ("p", "div") for child in element.children
    ):
        return False
    first_child = element.children[0]
    is_field = not first_child.children and (
        first_child.tag == "div" or (first_child.tag == "p" and first_child.label)
    )
    byline_length = _direct_prose_length(element, set()) or (
        first_child.prose if is_field else 0
    )
    return 0 < byline_length <= _MAX_BYLINE_LENGTH and byline_length < element.prose


def _find_dominant_region(
    outer: Element, weights: dict[Element, float], boilerplate_roles: set[int]
) -> Element | None:
    """Return the child region that outweighs the rest of ``outer``, if ``outer`` only wraps the article."""

    def score_region(region: Element) -> float:
        return weights[region] * (_TITLE_FACTOR if _has_article_markup(region) else 1)

    regions = [
        child
        for child in outer.children
        if child.tag in _REGION_TAGS and not child.is_furniture
    ]
    has_title = outer.parent is not None and any(
        child.tag == "h1" for child in outer.children
    )
    # Treat text-only siblings of a title as paragraphs, regardless of their tag.
    regions = [region for region in regions if region.children or not has_title]
    if outer.tag == "article" or not regions:
        return None
    inner = max(regions, key=score_region)
    total_weight = _direct_prose_length(outer, boilerplate_roles)
    total_weight += sum(
        weights[child] for child in outer.children if child.tag not in _TITLE_TAGS
    )
    if score_region(inner) <= total_weight - weights[inner]:
        return None
    if _has_article_markup(inner):
        return inner
    n_similar = sum(
        (region.tag, region.label) == (inner.tag, inner.label) for region in regions
    )
    is_section = n_similar > 1 and (has_title or inner.tag == "section")
    has_own_text = (
        total_weight - sum(weights[region] for region in regions)
        >= _OWN_PROSE_FRACTION * total_weight
    )
    return (
        None
        if is_section or has_own_text or (has_title and inner.tag == "table")
        else inner
    )


def _extract_article_batches(pages: Batches) -> Batches:
    for batch in pages:
        templates, texts = {}, []
        for row_index, (host, html) in enumerate(
            zip(batch["host"].to_pylist(), iter_texts(batch["html"]))
        ):
            if host not in templates:
                slots, prose, boilerplate, roles, support = (
                    batch[name][row_index].as_py() or ()
                    for name in ("slots", "prose", "boilerplate", "roles", "support")
                )
                templates[host] = Template(
                    dict(zip(slots, prose)),
                    frozenset(boilerplate),
                    dict(zip(roles, support)),
                )
            texts.append(templates[host].article(Page.parse(html)))
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(texts, pa.string()),
            }
        )
