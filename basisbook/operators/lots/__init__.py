"""Tax lot accounting: match sales to acquisitions using FIFO, HIFO or average cost."""
