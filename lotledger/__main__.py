from lotledger.cli import main

raise SystemExit(main())
