from tickyard.cli import main

raise SystemExit(main())
