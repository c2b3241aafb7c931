"""Schemas, file layouts and tasks for the two preset datasets: hourly bike rentals and web pages."""

from __future__ import annotations

from typing import NamedTuple

from leafline.sources.layout import FileLayout, Quoting, schema_from_annotations
from leafline.task import Task


class DemandRecord(NamedTuple):
    """Hourly rentals for one district, with fields in file order."""

    instant: int
    dteday: str
    season: float
    yr: float
    mnth: float
    hr: float
    holiday: float
    weekday: float
    workingday: float
    weathersit: float
    temp: float
    atemp: float
    hum: float
    windspeed: float
    casual: float
    registered: float
    cnt: float


class PageRecord(NamedTuple):
    """A crawled page, with fields in file order. The label is 1 if the page is evergreen."""

    url: str
    urlid: int
    boilerplate: str
    alchemy_category: str
    alchemy_category_score: float
    avglinksize: float
    commonlinkratio1: float
    commonlinkratio2: float
    commonlinkratio3: float
    commonlinkratio4: float
    compression_ratio: float
    embed_ratio: float
    framebased: float
    frame_tag_ratio: float
    has_domain_link: float
    html_ratio: float
    image_ratio: float
    is_news: float
    lengthy_link_domain: float
    linkwordscore: float
    news_front_page: float
    non_markup_alphanum_characters: float
    number_of_links: float
    numwords_in_url: float
    parametrized_link_ratio: float
    spelling_errors_ratio: float
    label: float


DEMAND_LAYOUT = FileLayout(schema_from_annotations(DemandRecord), ",", Quoting.NONE)
PAGE_LAYOUT = FileLayout(schema_from_annotations(PageRecord), "\t", Quoting.ENCLOSE)

# Exclude ID and date columns, plus the two counts that sum to the label and would leak it.
DEMAND_EXCLUDED_COLUMNS = ("instant", "dteday", "yr", "casual", "registered")
DEMAND_TASK = Task(
    label="cnt",
    numeric=tuple(
        name
        for name in DemandRecord._fields[:-1]
        if name not in DEMAND_EXCLUDED_COLUMNS
    ),
)

PAGE_CATEGORY_COLUMN = "alchemy_category"
PAGE_TASK = Task(
    label="label",
    numeric=PageRecord._fields[4:-1],
    categorical=(PAGE_CATEGORY_COLUMN,),
    binary=True,
)
