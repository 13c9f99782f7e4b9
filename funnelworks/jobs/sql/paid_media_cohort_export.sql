SELECT * FROM paid_media_cohort
