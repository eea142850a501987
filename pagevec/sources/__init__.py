"""Where rows come from and go to: stored tables, files on disk, collection folders."""
