SELECT gkgrecordid, ticker, label FROM field_mentions
