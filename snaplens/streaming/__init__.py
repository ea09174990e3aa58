"""Keep results up to date as rows and files arrive in any order. Late-arriving data is never dropped."""
