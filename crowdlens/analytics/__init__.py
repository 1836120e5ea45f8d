"""Reports on the crawl and on its posts, authors, tags, communities and links."""
